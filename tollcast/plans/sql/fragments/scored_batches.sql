-- The rows of `reports`, scored by one model per batch_id.
WITH lines AS (SELECT batch_id, $line_statistics FROM reports WHERE $is_train GROUP BY batch_id),
predictions AS (SELECT reports.*, $prediction AS predicted FROM reports LEFT JOIN lines USING (batch_id)),
scores AS (SELECT batch_id, $metrics FROM predictions WHERE NOT $is_train GROUP BY batch_id)
SELECT predictions.* EXCLUDE (predicted),
       CASE WHEN rmse IS NULL THEN 1.05::DOUBLE * reported_deaths ELSE predicted END AS predicted_deaths,
       rmse AS model_rmse, r2 AS model_r2
FROM predictions LEFT JOIN scores USING (batch_id)
