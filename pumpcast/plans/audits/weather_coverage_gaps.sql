WITH steps AS (
    SELECT location_key, date + 1 AS gap_start,
           lead(date) OVER (PARTITION BY location_key ORDER BY date) - 1 AS gap_end
    FROM (@{weather_facts}))
SELECT *, (gap_end - gap_start + 1)::INTEGER AS gap_days, gap_start < '2024-02-03' AS needs_backfill
FROM steps
WHERE gap_start <= gap_end
