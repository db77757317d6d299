-- The batch of every run day: each geocoded key's last response, cut to the trailing window.
WITH last_responses AS (
    SELECT response_id, make_timestamp(epoch_us(fetched_at))::DATE AS run_day
    FROM weather_responses
    WHERE location_key IN (SELECT location_key FROM (@{weather_requests}))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY location_key, run_day ORDER BY fetched_at DESC, response_id DESC))
SELECT * EXCLUDE (response_id)
FROM (@{weather_response_days}) JOIN last_responses USING (response_id)
WHERE date BETWEEN run_day - 30 AND run_day
