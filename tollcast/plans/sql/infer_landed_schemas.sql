WITH files AS ($landed_files),
lines AS ($csv_lines),
names AS (
    SELECT upload_id, generate_subscripts(cells, 1)::INTEGER AS column_no, unnest(cells) AS column_name
    FROM lines WHERE record_no = 0
),
found AS (
    SELECT names.*, record_no, nullif(cells[column_no], '') AS cell
    FROM names LEFT JOIN lines ON lines.upload_id = names.upload_id AND record_no > 0
)
SELECT ingest_date, file_name, column_no, column_name,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN count(*) FILTER (regexp_full_match(cell, '-?[0-9]+')) = count(record_no) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'float'
            ELSE 'text' END AS inferred_type,
       count(record_no) AS record_count, count(record_no) - count(cell) AS empty_count
FROM found JOIN files USING (upload_id)
GROUP BY ingest_date, file_name, column_no, column_name
