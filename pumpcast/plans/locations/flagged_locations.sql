SELECT *, CASE WHEN location_key IS NULL THEN 'no_key'
               WHEN count(*) OVER (PARTITION BY location_key) > 1 THEN 'repeated_key'
               WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates' END AS problem
FROM bronze_locations
