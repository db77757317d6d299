WITH loaded AS (
    FROM bronze_weather_daily
    UNION ALL BY NAME
    SELECT * EXCLUDE (row_id, bad_columns) FROM (@{typed_weather_text}) WHERE bad_columns IS NULL)
FROM loaded
QUALIFY 1 = row_number() OVER (
    PARTITION BY date, location_key
    ORDER BY ingested_at DESC, temp_max DESC, temp_min DESC, precip_sum DESC, latitude DESC,
             longitude DESC, source DESC)
