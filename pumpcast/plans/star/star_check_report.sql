WITH silver AS (@{silver_weather_daily}),
dim_location AS (@{gold_dim_location}),
dim_date AS (@{gold_dim_date}),
fact AS (@{gold_fct_weather_daily}),
counts (model, check_name, column_name, failures) AS (
    SELECT 'silver_weather_daily', 'not_null', 'date', count(*) FROM silver WHERE date IS NULL
    UNION ALL
    SELECT 'silver_weather_daily', 'not_null', 'location_key', count(*)
    FROM silver WHERE location_key IS NULL
    UNION ALL
    SELECT 'gold_dim_location', 'not_null', 'location_key', count(*)
    FROM dim_location WHERE location_key IS NULL
    UNION ALL
    SELECT 'gold_dim_date', 'not_null', 'date_day', count(*) FROM dim_date WHERE date_day IS NULL
    UNION ALL
    SELECT 'gold_fct_weather_daily', 'not_null', 'date_day', count(*)
    FROM fact WHERE date_day IS NULL
    UNION ALL
    SELECT 'gold_fct_weather_daily', 'not_null', 'location_key', count(*)
    FROM fact WHERE location_key IS NULL
    UNION ALL
    SELECT 'silver_weather_daily', 'unique', 'date-location_key', count(pair)
    FROM (SELECT date || '-' || location_key AS pair FROM silver GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'gold_dim_location', 'unique', 'location_key', count(location_key)
    FROM (SELECT location_key FROM dim_location GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'gold_dim_date', 'unique', 'date_day', count(date_day)
    FROM (SELECT date_day FROM dim_date GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'gold_fct_weather_daily', 'relationship', 'location_key', least(count(*), 1)
    FROM fact ANTI JOIN dim_location USING (location_key))
SELECT *, failures = 0 AS passed FROM counts
