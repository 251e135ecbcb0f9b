SELECT year, (row_number() OVER (PARTITION BY year ORDER BY abs_error DESC, id))::INTEGER AS place,
       id, entity, reported_deaths, predicted_deaths, abs_error, abs_error / nullif(reported_deaths, 0) AS rel_error
FROM (SELECT *, abs(predicted_deaths - reported_deaths) AS abs_error FROM $shown)
QUALIFY place <= 10
