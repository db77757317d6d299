WITH batch AS (SELECT * FROM stg_weather_load)
SELECT * FROM (@{weather_with_batch})
