WITH files AS ($landed_files)
SELECT ingest_date, file_name, record_no, entity, code, year, reported_deaths,
       CASE WHEN entity IS NULL THEN 'no_entity'
            WHEN year IS NULL THEN 'no_year'
            WHEN reported_deaths IS NULL THEN 'no_deaths' END AS problem
FROM ($csv_reports) JOIN files USING (upload_id)
