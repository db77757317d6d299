WITH RECURSIVE places AS (
    SELECT location_key, latitude, longitude,
           [trim(regexp_replace(strip_accents(lower(coalesce(text, ''))), '[\s\p{Z}]+', ' ', 'g'))
            FOR text IN [state, city]] AS name
    FROM bronze_locations
    WHERE location_key IS NOT NULL),
links AS (
    SELECT a.location_key AS here, b.location_key AS there
    FROM places a JOIN places b USING (latitude, longitude)
    UNION
    SELECT a.location_key, b.location_key
    FROM places a JOIN places b USING (name)
    WHERE NOT list_contains(name, '')),
reached (location_key, other_key) AS (
    SELECT location_key, location_key FROM places
    UNION
    SELECT location_key, there FROM reached JOIN links ON here = other_key)
SELECT location_key, min(other_key) AS group_key, count(DISTINCT other_key) AS group_size
FROM reached
GROUP BY location_key
