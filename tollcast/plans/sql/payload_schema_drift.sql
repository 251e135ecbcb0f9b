WITH fields AS (
    SELECT appended_at::DATE AS appended_date, unnest(json_keys(body)) AS field_name,
           unnest(json_extract(body, '$.*'))::VARCHAR AS value
    FROM ($json_objects)
)
SELECT appended_date, field_name,
       CASE WHEN value LIKE '"%' THEN 'string'
            WHEN value LIKE '{%' THEN 'object'
            WHEN value LIKE '[%' THEN 'array'
            WHEN value IN ('true', 'false') THEN 'boolean'
            WHEN value IN ('NaN', 'null') THEN lower(value)
            WHEN regexp_full_match(value, '-?[0-9]+') THEN 'integer'
            ELSE 'decimal' END AS kind,
       count(*) AS message_count,
       field_name IN ('Entity', 'Code', 'Year', 'Reported cholera deaths', 'timestamp') AS in_schema
FROM fields
GROUP BY ALL
