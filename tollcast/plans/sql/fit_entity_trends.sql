WITH reports AS (SELECT * FROM observations WHERE $is_complete),
lines AS (SELECT entity, count(*) AS trained, $line_statistics FROM reports WHERE $is_train GROUP BY entity),
scores AS (
    SELECT entity, count(*) AS tested, $metrics
    FROM (SELECT *, $prediction AS predicted FROM reports LEFT JOIN lines USING (entity) WHERE NOT $is_train)
    GROUP BY entity
)
SELECT entity, coalesce(trained, 0) AS train_rows, coalesce(tested, 0) AS test_rows, $slope AS slope,
       mean_deaths - slope * mean_year AS intercept, rmse, r2
FROM lines FULL JOIN scores USING (entity)
