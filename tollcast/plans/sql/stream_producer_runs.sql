WITH pauses AS (
    SELECT *, appended_at - lag(appended_at) OVER (PARTITION BY partition_no ORDER BY appended_at) AS pause
    FROM topic_messages
),
runs AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 SECOND) OVER (PARTITION BY partition_no ORDER BY appended_at) AS run_no
    FROM pauses
)
SELECT partition_no, min(appended_at) AS run_start, max(appended_at) AS run_end, count(*) AS message_count,
       min(partition_offset) AS first_offset, max(partition_offset) AS last_offset
FROM runs
GROUP BY partition_no, run_no
