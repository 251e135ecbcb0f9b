WITH leader AS (
    SELECT entity, sum(reported_deaths)::BIGINT AS deaths FROM $shown GROUP BY entity ORDER BY deaths DESC, entity LIMIT 1
),
figures AS (
    SELECT coalesce(sum(reported_deaths), 0)::BIGINT AS total_cases, $headline_accuracy AS accuracy,
           coalesce((SELECT entity FROM leader), 'N/A') AS top_entity,
           coalesce((SELECT deaths FROM leader), 0) AS top_entity_cases, count(DISTINCT entity) AS entity_count
    FROM $shown
)
SELECT *, format('{:,}', total_cases) AS total_text, format('{:.1f}%', accuracy) AS accuracy_text FROM figures
