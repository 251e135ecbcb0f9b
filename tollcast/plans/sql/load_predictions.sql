SELECT origin, id, row_number() OVER (ORDER BY entity, year, origin, id) AS row_no,
       entity, code, year, reported_deaths, predicted_deaths, created_at,
       coalesce(model_rmse, 0) AS model_rmse, coalesce(model_r2, 0) AS model_r2
FROM (
    SELECT 'current' AS origin, * FROM stored_predictions
    UNION ALL BY NAME
    SELECT 'legacy' AS origin, * FROM legacy_predictions
)
