WITH years AS (SELECT year::BIGINT AS period, $death_sums FROM $shown GROUP BY year),
decades AS (
    SELECT $decade AS period, sum(reported_deaths) AS deaths, count(DISTINCT entity) AS entities
    FROM $shown WHERE $spans_decades GROUP BY period
)
SELECT 'year' AS chart, period, 'predicted_deaths' AS variable, predicted_deaths AS value FROM years
UNION ALL SELECT 'year', period, 'reported_deaths', reported_deaths FROM years
UNION ALL SELECT 'decade', period, 'total_deaths', deaths FROM decades
UNION ALL SELECT 'decade', period, 'entity_count', entities FROM decades
