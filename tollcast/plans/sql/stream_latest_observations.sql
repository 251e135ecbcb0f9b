SELECT entity, year, message_id, code, reported_deaths, appended_at,
       count(*) OVER (PARTITION BY entity, year) AS message_count
FROM ($decoded_messages)
WHERE $is_complete
QUALIFY row_number() OVER (PARTITION BY entity, year ORDER BY appended_at DESC, message_id DESC) = 1
