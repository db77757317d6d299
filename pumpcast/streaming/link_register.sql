SELECT links.url, week_end, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT page_id) AS snapshot_count
FROM (@{workbook_links}) links JOIN listing_pages USING (page_id)
GROUP BY links.url, week_end
