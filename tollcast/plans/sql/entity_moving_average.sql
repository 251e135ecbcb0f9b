WITH years AS (SELECT entity, year, $death_sums FROM $shown GROUP BY entity, year),
trends AS (SELECT *, $moving_averages FROM years WINDOW series AS (PARTITION BY entity))
SELECT trends.*, trends.reported_deaths - earlier.reported_deaths AS reported_change
FROM trends LEFT JOIN years earlier ON earlier.entity = trends.entity AND earlier.year = trends.year::BIGINT - 1
