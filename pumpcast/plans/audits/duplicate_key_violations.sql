WITH keyed AS (
    SELECT 'bronze_locations' AS table_name, NULL::DATE AS date, location_key,
           NULL::VARCHAR AS product, count(*) AS row_count, count(DISTINCT t) AS version_count
    FROM bronze_locations t WHERE location_key IS NOT NULL GROUP BY location_key
    UNION ALL
    SELECT 'bronze_weather_daily', date, location_key, NULL, count(*), count(DISTINCT t)
    FROM bronze_weather_daily t WHERE date || location_key IS NOT NULL GROUP BY date, location_key
    UNION ALL
    SELECT 'stg_weather_load', date, location_key, NULL, count(*), count(DISTINCT t)
    FROM stg_weather_load t WHERE date || location_key IS NOT NULL GROUP BY date, location_key
    UNION ALL
    SELECT 'bronze_prices_daily', date, location_key, product, count(*), count(DISTINCT t)
    FROM bronze_prices_daily t WHERE date || location_key || product IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'stg_prices_load', date, location_key, product, count(*), count(DISTINCT t)
    FROM stg_prices_load t WHERE date || location_key || product IS NOT NULL GROUP BY ALL)
SELECT * FROM keyed WHERE row_count > 1
