WITH observed AS (SELECT entity, year, reported_deaths AS observed_deaths FROM $current_reports),
written AS (SELECT entity, year, reported_deaths AS stored_deaths FROM stored_predictions QUALIFY $is_newest_write)
SELECT *, CASE WHEN stored_deaths IS NULL THEN 'not_stored'
               WHEN observed_deaths IS NULL THEN 'not_observed'
               WHEN observed_deaths = stored_deaths THEN 'equal'
               ELSE 'differs' END AS status
FROM observed FULL JOIN written USING (entity, year)
