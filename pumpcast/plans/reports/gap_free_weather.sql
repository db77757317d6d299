WITH facts AS (@{weather_facts}),
calendar AS (
    SELECT location_key, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM facts
    GROUP BY location_key),
highs AS (SELECT location_key, date, temp_max AS value FROM facts WHERE temp_max IS NOT NULL),
lows AS (SELECT location_key, date, temp_min AS value FROM facts WHERE temp_min IS NOT NULL)
SELECT c.location_key, c.date, f.date IS NOT NULL AS observed,
       coalesce(f.temp_max,
                a.value + (b.value - a.value) * (c.date - a.date) / (b.date - a.date)) AS temp_max,
       coalesce(f.temp_min,
                x.value + (y.value - x.value) * (c.date - x.date) / (y.date - x.date)) AS temp_min,
       f.precip_sum
FROM calendar c
LEFT JOIN facts f ON c.location_key = f.location_key AND c.date = f.date
ASOF LEFT JOIN highs a ON c.location_key = a.location_key AND c.date > a.date
ASOF LEFT JOIN highs b ON c.location_key = b.location_key AND c.date < b.date
ASOF LEFT JOIN lows x ON c.location_key = x.location_key AND c.date > x.date
ASOF LEFT JOIN lows y ON c.location_key = y.location_key AND c.date < y.date
