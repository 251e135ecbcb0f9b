WITH reports AS (SELECT * FROM observations WHERE $is_complete),
overall AS (SELECT $line_statistics FROM reports WHERE $is_train),
lines AS (SELECT entity, $line_statistics FROM reports WHERE $is_train GROUP BY entity),
tested AS (SELECT reports.*, $prediction AS for_all FROM reports, overall WHERE NOT $is_train),
misses AS (
    SELECT unnest(['global_line', 'entity_line', 'entity_mean']) AS predictor,
           unnest([for_all, coalesce($prediction, for_all), if(mean_deaths IS NULL, for_all, greatest(0, mean_deaths))])
               - reported_deaths AS miss
    FROM tested LEFT JOIN lines USING (entity)
)
SELECT predictor, count(misses.predictor) AS test_rows, sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae
FROM unnest(['global_line', 'entity_line', 'entity_mean']) p(predictor) LEFT JOIN misses USING (predictor)
GROUP BY predictor
