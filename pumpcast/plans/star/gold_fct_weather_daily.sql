SELECT date AS date_day, location_key, temp_max, temp_min, precip_sum
FROM (@{silver_weather_daily})
