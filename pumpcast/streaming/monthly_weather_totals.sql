SELECT location_key, strftime(date, '%Y-%m') AS year_month, count(*) AS day_count,
       count(*) FILTER (precip_sum >= 1) AS wet_days, sum(precip_sum) AS precip_total,
       max(temp_max) AS highest_temp, min(temp_min) AS lowest_temp
FROM (@{weather_facts})
GROUP BY location_key, year_month
