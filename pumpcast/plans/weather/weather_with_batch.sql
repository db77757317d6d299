-- Bronze weather after merging the rows of `batch`, which the including statement defines.
WITH unambiguous AS (
    SELECT * FROM batch QUALIFY count(*) OVER (PARTITION BY date, location_key) = 1)
SELECT * FROM bronze_weather_daily ANTI JOIN unambiguous USING (date, location_key)
UNION ALL BY NAME
SELECT unambiguous.* FROM unambiguous JOIN bronze_weather_daily USING (date, location_key)
UNION ALL BY NAME
SELECT * FROM batch ANTI JOIN bronze_weather_daily USING (date, location_key)
