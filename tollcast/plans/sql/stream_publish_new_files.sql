WITH files AS (SELECT * FROM uploads WHERE contains(file_name, '.csv'))
SELECT upload_id, count(record_no) AS message_count, count(*) FILTER ($is_complete) AS complete_count,
       coalesce(sum(reported_deaths) FILTER ($is_complete), 0)::BIGINT AS total_deaths
FROM files LEFT JOIN ($csv_reports) USING (upload_id)
GROUP BY upload_id
