WITH chosen AS (
    SELECT * FROM $shown WHERE entity IN (SELECT DISTINCT entity FROM stored_predictions ORDER BY entity LIMIT 5)
),
years AS (SELECT *, $moving_averages FROM (SELECT year, $death_sums FROM chosen GROUP BY year) WINDOW series AS ()),
decades AS (
    SELECT $decade AS decade, sum(reported_deaths) AS deaths, count(DISTINCT entity) AS entities
    FROM chosen WHERE $spans_decades GROUP BY decade
),
total AS (SELECT coalesce(sum(reported_deaths), 0)::DOUBLE AS deaths FROM chosen)
SELECT 'total' AS panel, 'all' AS label, deaths AS value FROM total
UNION ALL SELECT 'entities', 'all', count(DISTINCT entity) FROM chosen
UNION ALL SELECT 'code', code, sum(reported_deaths) FROM chosen WHERE $known_code IS NOT NULL GROUP BY code
UNION ALL SELECT 'share', entity, 100 * sum(reported_deaths) / nullif((FROM total), 0) FROM chosen GROUP BY entity
UNION ALL SELECT 'accuracy', entity, $accuracy FROM chosen WHERE reported_deaths > 0 GROUP BY entity
UNION ALL SELECT 'year_reported', year::VARCHAR, reported_deaths FROM years
UNION ALL SELECT 'year_predicted', year::VARCHAR, predicted_deaths FROM years
UNION ALL SELECT 'average_reported', year::VARCHAR, reported_average FROM years WHERE reported_average IS NOT NULL
UNION ALL SELECT 'average_predicted', year::VARCHAR, predicted_average FROM years WHERE predicted_average IS NOT NULL
UNION ALL SELECT 'decade_reported', decade::VARCHAR, deaths FROM decades
UNION ALL SELECT 'decade_entities', decade::VARCHAR, entities FROM decades
