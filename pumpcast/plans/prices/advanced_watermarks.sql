WITH marks AS (
    SELECT f.source, f.entity, max(date) AS last_loaded_date,
           TIMESTAMPTZ '2024-03-04 23:00:00+00' AS updated_at
    FROM price_feeds f JOIN stg_prices_load USING (location_key)
    GROUP BY f.source, f.entity)
SELECT * FROM ingestion_state ANTI JOIN marks USING (source, entity)
UNION ALL
SELECT marks.* FROM marks LEFT JOIN ingestion_state USING (source, entity)
