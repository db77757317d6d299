SELECT l.location_key, count(w.location_key) AS bronze_rows, max(date) AS last_date,
       max(ingested_at) AS last_ingested_at,
       (DATE '2024-03-04' - max(date))::INTEGER AS days_behind,
       (31 - count(DISTINCT date) FILTER (date BETWEEN '2024-02-03' AND '2024-03-04'))::INTEGER
           AS missing_days
FROM (SELECT DISTINCT location_key FROM (@{weather_requests}) WHERE location_key IS NOT NULL) l
LEFT JOIN bronze_weather_daily w ON w.location_key = l.location_key
GROUP BY l.location_key
