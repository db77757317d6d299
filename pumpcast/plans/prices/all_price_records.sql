WITH trimmed AS (
    SELECT *, [regexp_replace(cell, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') FOR cell IN cells] AS texts
    FROM archive_sheet_rows JOIN (@{all_sheet_columns}) USING (url, sheet_idx)
    WHERE verdict = 'ok' AND row_idx > header_row),
picked AS (
    SELECT *, texts[coalesce(end_pos, start_pos) + 1] AS day, texts[price_pos + 1] AS amount
    FROM trimmed)
SELECT url, sheet_idx, header_row, row_idx, upper(texts[state_pos + 1]) AS state,
       upper(texts[municipality_pos + 1]) AS municipality,
       upper(texts[product_pos + 1]) AS product_label,
       CASE WHEN end_pos IS NULL AND start_pos IS NULL THEN DATE '2024-03-04'
            WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(day, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S',
                                    '%m/%d/%Y', '%d/%m/%Y'])::DATE END AS date,
       if(regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(try_cast(amount AS DOUBLE)), try_cast(amount AS DOUBLE), NULL) AS price
FROM picked
