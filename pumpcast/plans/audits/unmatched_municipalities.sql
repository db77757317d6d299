WITH listed AS (@{listed_towns}),
unmatched AS (
    SELECT state, municipality, count(*) AS row_count, count(DISTINCT url) AS workbook_count
    FROM (@{price_records}) ANTI JOIN listed USING (state, municipality)
    WHERE state IS NOT NULL AND municipality IS NOT NULL AND price IS NOT NULL
    GROUP BY state, municipality)
SELECT u.state, u.municipality, row_count, workbook_count, min(location_key) AS suggested_key
FROM unmatched u
LEFT JOIN listed l
    ON [regexp_replace(strip_accents(lower(text)), '[\s\p{Z}]+', ' ', 'g')
        FOR text IN [u.state, u.municipality]]
     = [regexp_replace(strip_accents(lower(text)), '[\s\p{Z}]+', ' ', 'g')
        FOR text IN [l.state, l.municipality]]
GROUP BY ALL
