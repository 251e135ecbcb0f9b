SELECT created_at::DATE AS created_date, count(*) AS row_count,
       count(*) FILTER (model_rmse IS NULL) AS fallback_rows,
       count(*) FILTER (NOT isfinite(model_r2)) AS degenerate_rows,
       median(model_r2) FILTER (isfinite(model_r2)) AS median_r2,
       sqrt(avg((predicted_deaths - reported_deaths) ** 2)) AS rmse,
       avg(abs(predicted_deaths - reported_deaths)) AS mae
FROM stored_predictions
GROUP BY created_date
