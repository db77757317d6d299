SELECT url, location_key, date, product, avg(price) AS price, count(*) AS row_count
FROM (@{fuel_records}) JOIN (@{listed_towns}) USING (state, municipality)
GROUP BY url, location_key, sheet_idx, date, product
QUALIFY sheet_idx = min(sheet_idx) OVER (PARTITION BY url, location_key)
