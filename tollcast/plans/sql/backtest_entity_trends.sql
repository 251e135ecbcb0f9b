WITH counts AS $current_reports,
targets AS (SELECT entity, year AS target_year, reported_deaths AS target_deaths FROM counts),
fits AS (
    SELECT target_year, target_deaths, arg_max(reported_deaths, year)::BIGINT AS last_count, $line_statistics
    FROM targets JOIN counts USING (entity) WHERE year < target_year
    GROUP BY entity, target_year, target_deaths HAVING count(*) >= 3
),
misses AS (SELECT *, $prediction - target_deaths AS miss FROM (SELECT *, target_year AS year FROM fits))
SELECT year, count(*) AS target_count, sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae,
       avg(abs(last_count - target_deaths)) AS naive_mae
FROM misses
GROUP BY year
