SELECT s.date, s.location_key,
       CASE WHEN f.date IS NULL THEN 'insert'
            WHEN count(*) OVER (PARTITION BY s.date, s.location_key) > 1 THEN 'ambiguous'
            WHEN s.temp_max IS NOT DISTINCT FROM f.temp_max
                AND s.temp_min IS NOT DISTINCT FROM f.temp_min
                AND s.precip_sum IS NOT DISTINCT FROM f.precip_sum THEN 'unchanged'
            ELSE 'update' END AS action,
       (s.ingested_at < f.ingested_at) IS TRUE AS older,
       s.temp_max, s.temp_min, s.precip_sum,
       f.temp_max AS old_temp_max, f.temp_min AS old_temp_min, f.precip_sum AS old_precip_sum
FROM stg_weather_load s
LEFT JOIN (@{weather_facts}) f ON f.date = s.date AND f.location_key = s.location_key
