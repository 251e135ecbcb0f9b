SELECT ingest_date, file_name, upload_id, strlen(content) AS size_bytes, md5(content) AS content_md5, replaced
FROM ($landed_files)
