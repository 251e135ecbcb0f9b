SELECT (row_number() OVER (ORDER BY total_deaths DESC, entity))::INTEGER AS place, entity, total_deaths,
       100 * total_deaths / nullif(sum(total_deaths) OVER (), 0) AS share_pct, accuracy
FROM (
    SELECT entity, sum(reported_deaths)::BIGINT AS total_deaths, $accuracy AS accuracy
    FROM $shown GROUP BY entity ORDER BY total_deaths DESC, entity LIMIT 10
)
