WITH batch AS (
    SELECT * EXCLUDE (run_day)
    FROM (@{weather_run_batches})
    QUALIFY run_day = max(run_day) OVER (PARTITION BY date, location_key))
SELECT * FROM (@{weather_with_batch})
