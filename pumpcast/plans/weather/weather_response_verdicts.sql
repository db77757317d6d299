WITH documents AS (
    SELECT *, if(json_valid(body), body, 'null')::JSON AS document FROM weather_responses),
fields AS (
    SELECT *, document -> '$.daily.time' AS days,
           [document -> '$.daily.temperature_2m_max', document -> '$.daily.temperature_2m_min',
            document -> '$.daily.precipitation_sum'] AS measures
    FROM documents),
judged AS (
    SELECT response_id, location_key, json_array_length(days) AS day_count, CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN status >= 400 THEN 'http_error'
        WHEN json_type(document) != 'OBJECT' THEN 'bad_json'
        WHEN len([1 FOR field IN list_append(measures, days) IF json_type(field) = 'ARRAY']) < 4
            THEN 'missing_field'
        WHEN len([1 FOR field IN measures IF json_array_length(field) != day_count]) > 0
            THEN 'unequal_lengths'
        WHEN day_count > list_unique([try_cast(text AS DATE) FOR text IN (days ->> '$[*]')
                                      IF regexp_full_match(text, '\d{4}-\d\d-\d\d')])
            THEN 'bad_date'
        WHEN list_has_any(flatten([json_type(field, '$[*]') FOR field IN measures]),
                          ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT'])
            THEN 'bad_value'
        ELSE 'ok' END AS verdict
    FROM fields)
SELECT response_id, location_key, verdict, if(verdict = 'ok', day_count, NULL)::INTEGER AS day_count
FROM judged
