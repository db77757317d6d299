SELECT entity, source, max(last_loaded_date) AS last_loaded_date,
       coalesce(max(last_loaded_date), DATE '2023-12-11') AS cutoff
FROM price_feeds LEFT JOIN ingestion_state USING (source, entity)
GROUP BY entity, source
