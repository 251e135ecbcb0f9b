WITH reports AS (
    SELECT *, date_trunc('week', sent_at)::DATE AS sent_week FROM observations WHERE $is_complete AND sent_at IS NOT NULL
),
standing AS (
    SELECT week_start, year, reported_deaths
    FROM (SELECT DISTINCT sent_week AS week_start FROM reports) JOIN reports ON sent_week <= week_start
    QUALIFY row_number() OVER (PARTITION BY week_start, entity, year ORDER BY sent_at DESC, obs_id DESC) = 1
),
totals AS (
    SELECT week_start, year, sum(reported_deaths)::BIGINT AS total_deaths, count(*) AS entity_count
    FROM standing GROUP BY week_start, year
)
SELECT *, total_deaths - lag(total_deaths, 1, 0) OVER (PARTITION BY year ORDER BY week_start) AS total_change
FROM totals
