WITH batch AS (
    SELECT * EXCLUDE (run_day) FROM (@{weather_run_batches}) WHERE run_day = DATE '2024-03-04')
SELECT * FROM (@{weather_with_batch})
