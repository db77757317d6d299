SELECT *
FROM (@{weather_response_days}) ANTI JOIN bronze_weather_daily USING (date, location_key)
WHERE date <= make_timestamp(epoch_us(ingested_at))::DATE
    AND location_key IN (SELECT location_key FROM (@{weather_requests}))
QUALIFY 1 = row_number() OVER (
    PARTITION BY date, location_key ORDER BY ingested_at DESC, response_id DESC)
