WITH parsed AS (
    SELECT *,
           if(regexp_full_match(date, ' *\d{4}-\d\d-\d\d *'), try_cast(date AS DATE), NULL) AS day,
           [if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL)
            FOR text IN [latitude, longitude, temp_max, temp_min, precip_sum]] AS numbers,
           regexp_extract(ingested_at,
               '^ *(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d{1,6})?)'
               || '(Z|[+-]\d\d:\d\d)? *$', ['clock', 'zone']) AS stamp,
           try_cast(stamp['clock'] || coalesce(nullif(stamp['zone'], ''), 'Z') AS TIMESTAMPTZ)
               AS instant
    FROM weather_text_load)
SELECT row_id, day AS date, location_key, numbers[1] AS latitude, numbers[2] AS longitude,
       numbers[3] AS temp_max, numbers[4] AS temp_min, numbers[5] AS precip_sum, source,
       instant AS ingested_at,
       nullif(concat_ws(',',
           if(p.date IS NOT NULL AND day IS NULL, 'date', NULL),
           if(p.latitude IS NOT NULL AND numbers[1] IS NULL, 'latitude', NULL),
           if(p.longitude IS NOT NULL AND numbers[2] IS NULL, 'longitude', NULL),
           if(p.temp_max IS NOT NULL AND numbers[3] IS NULL, 'temp_max', NULL),
           if(p.temp_min IS NOT NULL AND numbers[4] IS NULL, 'temp_min', NULL),
           if(p.precip_sum IS NOT NULL AND numbers[5] IS NULL, 'precip_sum', NULL),
           if(p.ingested_at IS NOT NULL AND instant IS NULL, 'ingested_at', NULL)),
           '') AS bad_columns
FROM parsed p
