WITH places AS (
    SELECT location_key, latitude, longitude, daily, timezone
    FROM (@{weather_requests})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY location_key ORDER BY latitude DESC, longitude DESC)),
gaps AS (FROM (@{weather_coverage_gaps}) WHERE needs_backfill),
openers AS (
    SELECT location_key, gap_start AS first_day
    FROM gaps AS gap
    WHERE NOT EXISTS (
        FROM gaps AS earlier
        WHERE earlier.location_key = gap.location_key
            AND gap.gap_start - earlier.gap_end - 1 BETWEEN 1 AND 7))
SELECT gaps.location_key, latitude, longitude, daily, timezone, first_day::VARCHAR AS start_date,
       least(max(gap_end), DATE '2024-02-02')::VARCHAR AS end_date
FROM gaps
ASOF JOIN openers ON gaps.location_key = openers.location_key AND gap_start >= first_day
JOIN places ON gaps.location_key = places.location_key
GROUP BY ALL
