WITH outbreak_years AS (
    SELECT entity, year, reported_deaths, avg(reported_deaths) OVER earlier AS baseline
    FROM $current_reports WHERE reported_deaths >= 0
    WINDOW earlier AS (PARTITION BY entity ORDER BY year ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier >= 3 AND reported_deaths >= 10 AND reported_deaths > 2 * baseline
)
SELECT entity, min(year) AS start_year, max(year) AS end_year,
       first(year ORDER BY reported_deaths DESC, year) AS peak_year, max(reported_deaths) AS peak_deaths,
       sum(reported_deaths)::BIGINT AS total_deaths, sum(reported_deaths - baseline) AS excess_deaths
FROM (SELECT *, year - row_number() OVER (PARTITION BY entity ORDER BY year) AS run FROM outbreak_years)
GROUP BY entity, run
