SELECT p.date, p.location_key, p.product, p.price, count(f.date) AS weather_days,
       avg(temp_max) AS mean_temp_max, avg(temp_min) AS mean_temp_min,
       sum(precip_sum) AS precip_total
FROM (@{price_facts}) p
LEFT JOIN (@{weather_facts}) f
    ON f.location_key = p.location_key AND f.date BETWEEN p.date - 6 AND p.date
GROUP BY ALL
