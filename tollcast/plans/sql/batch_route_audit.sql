SELECT batch_id, count(*) AS row_count,
       count(*) FILTER (NOT $is_storable) AS bad_rows,
       count(*) FILTER ($is_storable AND $is_train) AS train_rows,
       count(*) FILTER ($is_storable AND NOT $is_train) AS test_rows,
       CASE WHEN bad_rows > 0 THEN 'lost' WHEN train_rows = 0 OR test_rows = 0 THEN 'fallback' ELSE 'model' END AS route
FROM observations
GROUP BY batch_id
