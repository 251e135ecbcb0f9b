WITH files AS ($landed_files),
records AS (SELECT upload_id, max(record_no) AS record_count FROM ($csv_lines) GROUP BY upload_id)
SELECT md5(content) AS content_md5, min(ingest_date) AS first_date,
       first(file_name ORDER BY ingest_date, file_name) AS first_name, max(ingest_date) AS last_date,
       count(*) AS file_count, (count(*) - 1) * any_value(record_count) AS surplus_records
FROM files JOIN records USING (upload_id)
GROUP BY content
HAVING surplus_records > 0
