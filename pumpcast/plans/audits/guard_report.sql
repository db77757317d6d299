SELECT 'weather' AS job, 'all' AS entity, count(*) AS found, count(*) > 0 AS passed
FROM (@{weather_requests})
UNION ALL
SELECT 'prices', entity, count(url), count(url) > 0
FROM price_feeds LEFT JOIN (@{current_page_links}) USING (page_url)
GROUP BY entity
