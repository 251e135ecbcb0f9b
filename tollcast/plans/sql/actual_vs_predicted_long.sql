SELECT id, 'reported_deaths' AS variable, entity, year, reported_deaths::DOUBLE AS value FROM $shown
UNION ALL
SELECT id, 'predicted_deaths', entity, year, predicted_deaths FROM $shown
