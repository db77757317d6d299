WITH silver AS (
    FROM (@{merged_weather})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY date, location_key
        ORDER BY ingested_at DESC, temp_max DESC, temp_min DESC, precip_sum DESC)),
gold AS (SELECT *, true AS is_stored FROM (@{gold_fct_weather_daily}))
SELECT date, silver.location_key, if(is_stored, 'outdated', 'missing') AS problem,
       silver.temp_max, silver.temp_min, silver.precip_sum, ingested_at,
       gold.temp_max AS gold_temp_max, gold.temp_min AS gold_temp_min,
       gold.precip_sum AS gold_precip_sum
FROM silver
LEFT JOIN gold
    ON date IS NOT DISTINCT FROM date_day
    AND silver.location_key IS NOT DISTINCT FROM gold.location_key
WHERE is_stored IS NULL
    OR silver.temp_max IS DISTINCT FROM gold.temp_max
    OR silver.temp_min IS DISTINCT FROM gold.temp_min
    OR silver.precip_sum IS DISTINCT FROM gold.precip_sum
