WITH lines AS (
    SELECT entity, max(year) AS last_year, $line_statistics FROM $current_reports GROUP BY entity HAVING count(*) >= 3
)
SELECT entity, horizon::INTEGER AS horizon, year AS forecast_year, $prediction AS predicted_deaths
FROM (SELECT *, last_year + horizon AS year FROM lines, range(1, 6) h(horizon))
