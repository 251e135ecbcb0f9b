SELECT selection_id, id, variable, entity, year,
       row_number() OVER (PARTITION BY selection_id, entity, variable ORDER BY year, id) AS point_no, value
FROM (SELECT *, 'reported_deaths' AS variable, reported_deaths::DOUBLE AS value FROM $selected
      UNION ALL SELECT *, 'predicted_deaths', predicted_deaths FROM $selected)
