SELECT entity, year, id, code, reported_deaths, predicted_deaths, model_rmse, model_r2, created_at,
       count(*) OVER (PARTITION BY entity, year) - 1 AS removed
FROM stored_predictions
QUALIFY $is_newest_write
