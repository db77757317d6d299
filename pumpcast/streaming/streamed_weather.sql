SELECT * EXCLUDE (response_id)
FROM (@{weather_response_days})
WHERE location_key IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY date, location_key ORDER BY ingested_at DESC, response_id DESC)
