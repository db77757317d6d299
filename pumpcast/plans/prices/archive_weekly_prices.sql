SELECT url, sheet_idx, date, 'rio_de_janeiro_rj_sudeste' AS location_key, product,
       avg(price) AS price, count(*) AS row_count,
       'BRL' AS currency, 'R$/litro' AS unit, 'anp_resumo_semanal_lpc' AS source
FROM (@{fuel_records})
WHERE state = 'RJ' AND municipality = 'RIO DE JANEIRO'
GROUP BY url, sheet_idx, date, product
QUALIFY sheet_idx = min(sheet_idx) OVER (PARTITION BY url)
