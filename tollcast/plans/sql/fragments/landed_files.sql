SELECT uploaded_at::DATE AS ingest_date, file_name, upload_id, content,
       count(*) OVER (PARTITION BY ingest_date, file_name) - 1 AS replaced
FROM uploads
QUALIFY row_number() OVER (PARTITION BY ingest_date, file_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
