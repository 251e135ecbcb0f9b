SELECT id, entity, code, year, reported_deaths, predicted_deaths, created_at,
       coalesce(model_rmse, 0) AS model_rmse, coalesce(model_r2, 0) AS model_r2
FROM $shown
WHERE entity IN (SELECT DISTINCT entity FROM stored_predictions ORDER BY entity LIMIT 5)
ORDER BY entity, year, id
