-- A full rebuild of the fact, with the merged table standing in for bronze.
WITH merged AS (@{merged_weather})
SELECT * FROM (
    WITH bronze_weather_daily AS (SELECT * FROM merged)
    SELECT * FROM (@{gold_fct_weather_daily}))
