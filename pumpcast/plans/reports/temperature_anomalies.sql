WITH facts AS (SELECT *, month(date) AS month FROM (@{weather_facts}) WHERE temp_max IS NOT NULL),
baselines AS (
    SELECT location_key, month, count(*) AS baseline_days, avg(temp_max) AS baseline_mean,
           stddev_samp(temp_max) AS baseline_sd
    FROM facts
    GROUP BY location_key, month
    HAVING count(*) >= 20 AND min(temp_max) < max(temp_max))
SELECT location_key, date, temp_max, baseline_days, baseline_mean, baseline_sd,
       (temp_max - baseline_mean) / baseline_sd AS z_score
FROM facts JOIN baselines USING (location_key, month)
WHERE abs(temp_max - baseline_mean) > 3 * baseline_sd
