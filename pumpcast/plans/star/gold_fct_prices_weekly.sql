WITH prices AS (@{price_facts})
SELECT p.date AS date_day, p.location_key, p.product, p.price, earlier.price AS previous_price,
       p.price / nullif(earlier.price, 0) AS price_ratio
FROM prices p
LEFT JOIN prices earlier
    ON earlier.location_key = p.location_key AND earlier.product = p.product
    AND earlier.date = p.date - 7
