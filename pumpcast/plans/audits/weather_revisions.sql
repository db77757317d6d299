WITH loads AS (
    SELECT *, {'high': temp_max, 'low': temp_min, 'rain': precip_sum} AS measures
    FROM bronze_weather_daily
    WHERE date IS NOT NULL AND location_key IS NOT NULL AND ingested_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY date, location_key, ingested_at
        ORDER BY temp_max DESC NULLS LAST, temp_min DESC NULLS LAST, precip_sum DESC NULLS LAST)),
marked AS (
    SELECT *, measures IS DISTINCT FROM
              lag(measures) OVER (PARTITION BY date, location_key ORDER BY ingested_at) AS starts
    FROM loads),
numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY date, location_key ORDER BY ingested_at) AS number
    FROM marked)
SELECT date, location_key, number::INTEGER AS version, temp_max, temp_min, precip_sum,
       min(ingested_at) AS valid_from,
       lead(min(ingested_at)) OVER (PARTITION BY date, location_key ORDER BY number) AS valid_to,
       count(*) AS load_count
FROM numbered
GROUP BY date, location_key, number, temp_max, temp_min, precip_sum
