WITH flags AS (
    SELECT batch_id, entity IS NULL AS entity_null, code IS NULL AS code_null, year IS NULL AS year_null,
           reported_deaths IS NULL AS deaths_null, length(entity) > 100 AS entity_too_long,
           length(code) > 10 AS code_too_long, code IS NULL OR NOT $is_storable AS "any"
    FROM observations
),
broken AS (SELECT * FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (batch_id)) INTO NAME rule VALUE breaks) WHERE breaks),
rules AS (
    SELECT unnest(['entity_null', 'code_null', 'year_null', 'deaths_null', 'entity_too_long', 'code_too_long', 'any'])
        AS rule
)
SELECT rule, count(batch_id) AS row_count, count(DISTINCT batch_id) AS batch_count
FROM rules LEFT JOIN broken USING (rule)
GROUP BY rule
