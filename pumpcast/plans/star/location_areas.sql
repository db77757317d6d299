-- The greatest pair of region and state of each location.
SELECT location_key, region, state
FROM bronze_locations
QUALIFY 1 = row_number() OVER (
    PARTITION BY location_key ORDER BY region DESC NULLS LAST, state DESC NULLS LAST)
