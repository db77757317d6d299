SELECT location_key, latitude, longitude,
       'temperature_2m_max,temperature_2m_min,precipitation_sum' AS daily, 'UTC' AS timezone,
       '2024-02-03' AS start_date, '2024-03-04' AS end_date
FROM bronze_locations
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
