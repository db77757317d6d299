WITH prices AS (SELECT * FROM (@{price_facts}) WHERE price > 0),
ratios AS (
    SELECT location_key, date, e.price / g.price AS ratio
    FROM prices e JOIN prices g USING (location_key, date)
    WHERE e.product = 'etanol' AND g.product = 'gasolina')
SELECT state, date, count(*) AS location_count, min(ratio) AS min_ratio,
       median(ratio) AS median_ratio, max(ratio) AS max_ratio
FROM ratios LEFT JOIN (@{location_areas}) USING (location_key)
GROUP BY state, date
