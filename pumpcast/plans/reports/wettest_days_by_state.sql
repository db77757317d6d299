SELECT state, year(date)::INTEGER AS year,
       row_number() OVER (PARTITION BY state, year(date)
                          ORDER BY precip_sum DESC, date, location_key)::INTEGER AS rank_no,
       date, location_key, precip_sum
FROM (@{weather_facts}) JOIN (@{location_areas}) USING (location_key)
WHERE state IS NOT NULL AND precip_sum IS NOT NULL
QUALIFY rank_no <= 10
