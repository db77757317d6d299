WITH days AS (SELECT DISTINCT date, location_key FROM bronze_weather_daily)
SELECT model, column_name, date AS date_day, location_key, NULL::VARCHAR AS city
FROM days
JOIN (VALUES ('silver_weather_daily', 'date'), ('silver_weather_daily', 'location_key'),
             ('gold_fct_weather_daily', 'date_day'), ('gold_fct_weather_daily', 'location_key')
     ) checks (model, column_name)
    ON if(column_name = 'location_key', location_key IS NULL, date IS NULL)
UNION ALL
SELECT DISTINCT 'gold_dim_date', 'date_day', NULL::DATE, NULL, NULL FROM days WHERE date IS NULL
UNION ALL
SELECT 'gold_dim_location', 'location_key', NULL, NULL, city
FROM bronze_locations WHERE location_key IS NULL
