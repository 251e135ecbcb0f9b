WITH older AS (SELECT * EXCLUDE (id) FROM legacy_predictions QUALIFY $is_newest_write),
newer AS (SELECT * EXCLUDE (id) FROM stored_predictions QUALIFY $is_newest_write),
outcomes AS (
    SELECT entity, year,
           CASE WHEN older.entity IS NULL THEN 'inserted'
                WHEN newer.entity IS NULL THEN 'kept'
                WHEN older.created_at IS NULL OR newer.created_at >= older.created_at THEN 'updated'
                ELSE 'kept' END AS outcome
    FROM older FULL JOIN newer USING (entity, year)
)
SELECT * FROM outcomes JOIN newer USING (entity, year) WHERE outcome <> 'kept'
UNION ALL BY NAME
SELECT * FROM outcomes JOIN older USING (entity, year) WHERE outcome = 'kept'
