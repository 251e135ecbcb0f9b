WITH lines AS (SELECT entity, count(DISTINCT year) AS years, $line_statistics FROM stored_predictions GROUP BY entity)
SELECT id, entity, year, reported_deaths,
       CASE WHEN model_rmse IS NULL AND years >= 2 THEN $prediction ELSE predicted_deaths END AS predicted_deaths,
       model_rmse IS NULL AND years >= 2 AS rescored
FROM stored_predictions JOIN lines USING (entity)
