SELECT strftime(date, '%Y-%m') AS year_month,
       CASE grouping(region, state) WHEN 0 THEN 'state' WHEN 1 THEN 'region'
            ELSE 'all' END AS level,
       region, state, count(DISTINCT location_key) AS location_count, count(*) AS fact_count,
       avg(temp_max) AS mean_temp_max, avg(temp_min) AS mean_temp_min,
       avg(precip_sum) AS mean_precip
FROM (@{weather_facts}) LEFT JOIN (@{location_areas}) USING (location_key)
GROUP BY year_month, ROLLUP (region, state)
