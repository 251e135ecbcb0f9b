WITH decoded AS ($decoded_messages),
statuses AS (
    SELECT message_id,
           CASE WHEN malformed THEN 'malformed'
                WHEN entity IS NULL THEN 'no_entity'
                WHEN year IS NULL THEN 'bad_year'
                WHEN reported_deaths IS NULL THEN 'bad_deaths'
                WHEN NOT $is_storable THEN 'too_long'
                ELSE 'ok' END AS status
    FROM decoded
)
SELECT message_id, status, entity, code, year, reported_deaths
FROM statuses LEFT JOIN (SELECT * FROM decoded WHERE $is_storable) USING (message_id)
