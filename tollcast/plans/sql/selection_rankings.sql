WITH standings AS (
    SELECT selection_id, entity, sum(reported_deaths) AS deaths, $accuracy AS accuracy
    FROM $selected GROUP BY selection_id, entity
),
places AS (
    SELECT *, (row_number() OVER (selection ORDER BY deaths DESC, entity))::INTEGER AS by_deaths,
           (row_number() OVER (selection ORDER BY round(accuracy, 6) DESC NULLS LAST, entity))::INTEGER AS by_accuracy
    FROM standings WINDOW selection AS (PARTITION BY selection_id)
)
SELECT selection_id, 'deaths' AS ranking, by_deaths AS place, entity,
       100 * deaths / nullif(sum(deaths) OVER (PARTITION BY selection_id), 0) AS pct
FROM places WHERE by_deaths <= 10
UNION ALL
SELECT selection_id, 'accuracy', by_accuracy, entity, accuracy FROM places WHERE by_accuracy <= 10 AND accuracy IS NOT NULL
