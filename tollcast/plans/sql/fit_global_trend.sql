WITH reports AS (SELECT * FROM observations WHERE $is_complete),
line AS (SELECT count(*) AS train_rows, $line_statistics FROM reports WHERE $is_train),
scores AS (
    SELECT count(*) AS test_rows, $metrics
    FROM (SELECT reported_deaths, $prediction AS predicted FROM reports, line WHERE NOT $is_train)
)
SELECT train_rows, test_rows, $slope AS slope, mean_deaths - slope * mean_year AS intercept, rmse, r2 FROM line, scores
