WITH fields AS (
    SELECT *,
           [CASE WHEN json_extract(body, key)::VARCHAR <> 'NaN' THEN json_extract_string(body, key) END
            FOR key IN ['Entity', 'Code', 'timestamp']] AS texts,
           [try_cast(json_extract(body, key)::VARCHAR AS DOUBLE)
            FOR key IN ['Year', 'Reported cholera deaths']] AS numbers,
           [CASE WHEN number = floor(number) THEN try_cast(number AS INTEGER) END FOR number IN numbers] AS whole
    FROM ($json_objects)
)
SELECT message_id, appended_at, payload, body IS NULL AS malformed,
       texts[1] AS entity, texts[2] AS code, whole[1] AS year, whole[2] AS reported_deaths, texts[3] AS stamp
FROM fields
