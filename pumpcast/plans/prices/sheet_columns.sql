-- The layouts as the daily load sees them, for which a header below row 119 is none.
SELECT url, sheet_idx, header_row, state_pos, municipality_pos, product_pos, price_pos, end_pos,
       start_pos, coalesce(verdict, 'no_header') AS verdict
FROM (SELECT DISTINCT url, sheet_idx FROM archive_sheet_rows)
LEFT JOIN (FROM (@{all_sheet_columns}) WHERE header_row < 120) USING (url, sheet_idx)
