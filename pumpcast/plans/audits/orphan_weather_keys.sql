SELECT location_key, count(*) AS fact_rows, min(date_day) AS first_date, max(date_day) AS last_date
FROM (@{gold_fct_weather_daily}) ANTI JOIN bronze_locations USING (location_key)
GROUP BY location_key
