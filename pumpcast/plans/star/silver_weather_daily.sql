SELECT *
FROM bronze_weather_daily
QUALIFY 1 = row_number() OVER (
    PARTITION BY date, location_key
    ORDER BY ingested_at DESC NULLS LAST, temp_max DESC NULLS LAST, temp_min DESC NULLS LAST,
             precip_sum DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
             source DESC NULLS LAST)
