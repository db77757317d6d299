SELECT entity, link_pos, url, week_end, cutoff
FROM price_feeds
JOIN (@{feed_cutoffs}) USING (entity)
JOIN (@{current_page_links}) USING (page_url)
WHERE link_pos < 40 AND (week_end IS NULL OR week_end > cutoff)
