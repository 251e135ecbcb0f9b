SELECT (row_number() OVER (ORDER BY round(accuracy, 6) DESC, entity))::INTEGER AS place, entity, accuracy
FROM (SELECT entity, $accuracy AS accuracy FROM stored_predictions WHERE reported_deaths > 0 GROUP BY entity)
QUALIFY place <= 10
