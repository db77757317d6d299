WITH compared AS (
    SELECT entity, last_loaded_date AS bookmark,
           (SELECT max(date) FROM bronze_prices_daily p
            WHERE p.location_key = f.location_key AND p.source = 'anp_resumo_semanal_lpc'
           ) AS loaded_through
    FROM price_feeds f JOIN (@{feed_cutoffs}) USING (entity))
SELECT *, CASE WHEN bookmark IS NULL THEN if(loaded_through IS NULL, 'never_loaded', 'no_bookmark')
               WHEN loaded_through IS NULL THEN 'no_data'
               WHEN bookmark = loaded_through THEN 'in_step'
               ELSE if(bookmark < loaded_through, 'behind', 'ahead') END AS status
FROM compared
