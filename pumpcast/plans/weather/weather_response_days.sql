WITH usable AS MATERIALIZED (
    SELECT r.*
    FROM weather_responses r JOIN (@{weather_response_verdicts}) USING (response_id)
    WHERE verdict = 'ok')
SELECT response_id, unnest(body ->> '$.daily.time[*]')::DATE AS date, location_key,
       latitude, longitude,
       unnest(body ->> '$.daily.temperature_2m_max[*]')::DOUBLE AS temp_max,
       unnest(body ->> '$.daily.temperature_2m_min[*]')::DOUBLE AS temp_min,
       unnest(body ->> '$.daily.precipitation_sum[*]')::DOUBLE AS precip_sum,
       'open-meteo' AS source, fetched_at AS ingested_at
FROM usable
