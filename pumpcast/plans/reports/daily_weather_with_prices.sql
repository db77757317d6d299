WITH prices AS (@{price_facts})
SELECT f.date, f.location_key, temp_max, temp_min, precip_sum,
       g.date AS gasoline_date, g.price AS gasoline_price,
       e.date AS ethanol_date, e.price AS ethanol_price
FROM (@{weather_facts}) f
ASOF LEFT JOIN (SELECT * FROM prices WHERE product = 'gasolina') g
    ON f.location_key = g.location_key AND f.date >= g.date
ASOF LEFT JOIN (SELECT * FROM prices WHERE product = 'etanol') e
    ON f.location_key = e.location_key AND f.date >= e.date
