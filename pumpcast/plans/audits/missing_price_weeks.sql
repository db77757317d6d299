WITH weeks AS (
    SELECT DISTINCT location_key, product, date + (6 - dayofweek(date))::INTEGER AS week_end
    FROM bronze_prices_daily
    WHERE date || location_key || product || price IS NOT NULL),
calendar AS (
    SELECT location_key, product,
           unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAYS))::DATE AS week_end
    FROM weeks
    GROUP BY location_key, product)
SELECT c.*, w.week_end AS previous_week_end
FROM calendar c
ASOF JOIN weeks w
    ON c.location_key = w.location_key AND c.product = w.product AND c.week_end >= w.week_end
WHERE c.week_end > w.week_end
