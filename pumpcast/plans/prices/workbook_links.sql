WITH pages AS (
    SELECT page_id,
           regexp_extract_all(html, '(?i)href="([^"]*resumo_semanal_lpc_[^"]*\.xlsx)"', 1) AS hrefs
    FROM listing_pages
    WHERE status < 400),
sightings AS (SELECT page_id, unnest(hrefs) AS href, unnest(range(len(hrefs))) AS pos FROM pages),
links AS (
    SELECT page_id, if(href LIKE 'http%', href, 'https://precos.example' || href) AS url,
           min(pos) AS first_pos
    FROM sightings
    GROUP BY ALL)
SELECT page_id, (rank() OVER (PARTITION BY page_id ORDER BY first_pos) - 1)::INTEGER AS link_pos,
       url, @{url_week_end} AS week_end
FROM links
