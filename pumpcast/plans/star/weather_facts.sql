-- The current version of each day and location whose keys are both known.
SELECT date, location_key, ingested_at, temp_max, temp_min, precip_sum
FROM (@{silver_weather_daily})
WHERE date IS NOT NULL AND location_key IS NOT NULL
