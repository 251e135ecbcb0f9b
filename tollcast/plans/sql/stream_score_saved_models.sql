WITH lines AS (SELECT entity, $line_statistics FROM stored_predictions GROUP BY entity HAVING count(DISTINCT year) >= 2)
SELECT obs_id, entity, year, reported_deaths, coalesce($prediction, 1.05::DOUBLE * reported_deaths) AS predicted_deaths,
       mean_deaths IS NULL AS is_fallback
FROM observations LEFT JOIN lines USING (entity)
WHERE $is_complete
