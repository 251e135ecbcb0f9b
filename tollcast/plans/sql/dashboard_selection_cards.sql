WITH matched AS $selected,
figures AS (
    SELECT selection_id, sum(reported_deaths)::BIGINT AS total, $headline_accuracy AS accuracy,
           count(DISTINCT entity) AS entity_count
    FROM matched GROUP BY selection_id
),
leaders AS (
    SELECT selection_id, entity, sum(reported_deaths)::BIGINT AS deaths FROM matched GROUP BY selection_id, entity
    QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY deaths DESC, entity) = 1
)
SELECT selection_id, coalesce(total, 0) AS total_cases, coalesce(accuracy, 0) AS accuracy,
       coalesce(entity, 'N/A') AS top_entity, coalesce(deaths, 0) AS top_entity_cases,
       coalesce(entity_count, 0) AS entity_count
FROM selections LEFT JOIN figures USING (selection_id) LEFT JOIN leaders USING (selection_id)
