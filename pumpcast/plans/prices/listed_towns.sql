SELECT DISTINCT location_key,
       upper(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS state,
       upper(regexp_replace(city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS municipality
FROM bronze_locations
WHERE location_key IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
