WITH reports AS (SELECT DISTINCT * FROM observations WHERE $is_complete AND sent_at IS NOT NULL),
changes AS (
    SELECT *, reported_deaths IS DISTINCT FROM lag(reported_deaths) OVER sent AS changed
    FROM reports WINDOW sent AS (PARTITION BY entity, year ORDER BY sent_at, obs_id)
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY entity, year ORDER BY sent_at, obs_id) AS version_no
    FROM changes
)
SELECT entity, year, version_no, reported_deaths, min(sent_at) AS valid_from,
       lead(min(sent_at)) OVER (PARTITION BY entity, year ORDER BY version_no) AS valid_to, count(*) AS report_count
FROM numbered
GROUP BY entity, year, version_no, reported_deaths
