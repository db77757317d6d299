SELECT row_text AS layout, count(*) AS sheet_count,
       count(*) FILTER (verdict = 'ok') AS usable_sheets, count(DISTINCT url) AS workbook_count,
       min(@{url_week_end}) AS first_week, max(@{url_week_end}) AS last_week
FROM (@{sheet_columns}) JOIN (@{normalized_sheet_text}) USING (url, sheet_idx)
WHERE row_idx = header_row
GROUP BY row_text
