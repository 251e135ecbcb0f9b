SELECT entity, row_count, first_value(entity) OVER (same_name ORDER BY row_count DESC, entity) AS usual_entity,
       count(*) OVER same_name AS variant_count
FROM (SELECT entity, count(*) AS row_count FROM stored_predictions GROUP BY entity)
WINDOW same_name AS (PARTITION BY regexp_replace(trim(lower(nfc_normalize(entity)), ' '), ' +', ' ', 'g'))
QUALIFY variant_count > 1
