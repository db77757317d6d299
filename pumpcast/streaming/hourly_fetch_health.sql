WITH calls AS (
    SELECT 'weather' AS kind, fetched_at, status FROM weather_responses
    UNION ALL SELECT 'listing', fetched_at, status FROM listing_pages
    UNION ALL SELECT 'workbook', fetched_at, status FROM price_files)
SELECT kind, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS calls,
       count(*) - count(status) AS no_answer, count(*) FILTER (status >= 400) AS http_errors
FROM calls
GROUP BY kind, hour_start
