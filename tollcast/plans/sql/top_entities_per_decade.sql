WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY decade ORDER BY total_deaths DESC, entity) AS place
    FROM (SELECT $decade AS decade, entity, sum(reported_deaths)::BIGINT AS total_deaths FROM $shown GROUP BY ALL)
)
SELECT r.decade, r.place::INTEGER AS place, r.entity, r.total_deaths,
       100 * r.total_deaths / nullif(sum(r.total_deaths) OVER (PARTITION BY r.decade), 0) AS share_pct,
       earlier.place AS previous_place
FROM ranked r LEFT JOIN ranked earlier ON earlier.entity = r.entity AND earlier.decade = r.decade - 10
WHERE r.place <= 10
