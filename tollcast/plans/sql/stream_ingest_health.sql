WITH stamped AS (
    SELECT *, CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                   THEN try_cast(stamp AS TIMESTAMP) END AS sent_at
    FROM ($decoded_messages)
)
SELECT date_trunc('hour', appended_at) AS hour_start, count(*) AS message_count,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (malformed) AS malformed_count,
       count(*) FILTER (NOT malformed AND sent_at IS NULL) AS unstamped_count,
       count(*) FILTER (appended_at > sent_at + INTERVAL 300 SECOND) AS late_count,
       count(*) FILTER (appended_at < sent_at) AS early_count
FROM stamped
GROUP BY hour_start
