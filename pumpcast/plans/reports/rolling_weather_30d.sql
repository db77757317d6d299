SELECT location_key, date, count(*) OVER period AS day_count,
       sum(precip_sum) OVER period AS precip_total, avg(temp_max) OVER period AS mean_temp_max,
       min(temp_min) OVER period AS lowest_temp
FROM (@{weather_facts})
WINDOW period AS (PARTITION BY location_key ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
