WITH means AS (
    SELECT url, state, municipality, date, product, avg(price) AS price, count(*) AS row_count
    FROM (@{all_fuel_records}) JOIN (@{all_sheet_columns}) USING (url, sheet_idx)
    WHERE coalesce(end_pos, start_pos) IS NOT NULL
    GROUP BY url, sheet_idx, state, municipality, date, product
    QUALIFY sheet_idx = min(sheet_idx) OVER (PARTITION BY url, state, municipality))
SELECT url, date, location_key, product, price, 'BRL' AS currency, 'R$/litro' AS unit,
       'anp_resumo_semanal_lpc' AS source, TIMESTAMPTZ '2024-03-04 23:00:00+00' AS ingested_at
FROM means
JOIN price_feeds USING (state, municipality)
ANTI JOIN bronze_prices_daily USING (date, location_key, product)
QUALIFY 1 = row_number() OVER (
    PARTITION BY date, location_key, product ORDER BY row_count DESC, url, state, municipality)
