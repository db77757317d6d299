WITH headers AS (
    SELECT url, sheet_idx, min(row_idx) FILTER (header_like) AS row_idx
    FROM (@{normalized_sheet_text})
    GROUP BY ALL),
header_cells AS (
    SELECT url, sheet_idx, unnest(names) AS name, unnest(range(len(names)))::INTEGER AS pos
    FROM (@{normalized_sheet_cells}) JOIN headers USING (url, sheet_idx, row_idx)),
positions AS (
    SELECT url, sheet_idx, row_idx AS header_row,
           coalesce(min(pos) FILTER (name LIKE '%estado%'),
                    min(pos) FILTER (name LIKE '%uf%')) AS state_pos,
           min(pos) FILTER (name LIKE '%municip%') AS municipality_pos,
           min(pos) FILTER (name LIKE '%produto%') AS product_pos,
           coalesce(
               min(pos) FILTER (name LIKE '%preco%' AND name LIKE '%medio%'
                                AND name LIKE '%revenda%'),
               min(pos) FILTER (name LIKE '%preco%' AND name LIKE '%medio%'
                                AND name LIKE '%venda%'),
               min(pos) FILTER (name LIKE '%preco%' AND name LIKE '%revenda%')) AS price_pos,
           min(pos) FILTER (name LIKE '%data%' AND name LIKE '%final%') AS end_pos,
           min(pos) FILTER (name LIKE '%data%' AND name LIKE '%inicial%') AS start_pos
    FROM headers LEFT JOIN header_cells USING (url, sheet_idx)
    GROUP BY url, sheet_idx, row_idx)
SELECT *, CASE WHEN header_row IS NULL THEN 'no_header'
               WHEN state_pos + municipality_pos + product_pos + price_pos IS NULL
                   THEN 'missing_column'
               ELSE 'ok' END AS verdict
FROM positions
