SELECT date, location_key, rule, temp_max, temp_min, precip_sum
FROM (@{weather_facts}),
     LATERAL (VALUES ('missing_measure', temp_max + temp_min + precip_sum IS NULL),
                     ('min_above_max', temp_min > temp_max),
                     ('negative_rain', precip_sum < 0)) rules (rule, is_broken)
WHERE is_broken
