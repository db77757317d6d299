WITH dry_days AS (
    SELECT *, lag(date) OVER (PARTITION BY location_key ORDER BY date) IS DISTINCT FROM date - 1
              AS starts
    FROM (@{weather_facts})
    WHERE precip_sum < 1),
spells AS (
    SELECT *, max(date) FILTER (starts) OVER (PARTITION BY location_key ORDER BY date) AS start_date
    FROM dry_days)
SELECT location_key, start_date, max(date) AS end_date, count(*)::INTEGER AS day_count,
       max(temp_max) AS peak_temp
FROM spells
GROUP BY location_key, start_date
HAVING count(*) >= 7
