-- The links of the last snapshot of each listing page.
SELECT page_url, link_pos, url, week_end
FROM (@{workbook_links})
JOIN (SELECT url AS page_url, arg_max(page_id, (fetched_at, page_id)) AS page_id
      FROM listing_pages GROUP BY url) USING (page_id)
