WITH counts AS $current_reports,
slopes AS (
    SELECT entity, max(b.year) AS last_year,
           median((b.reported_deaths::DOUBLE - a.reported_deaths) / (b.year::DOUBLE - a.year)) AS slope
    FROM counts a JOIN counts b USING (entity) WHERE a.year < b.year GROUP BY entity
)
SELECT entity, count(*) AS year_count, last_year, slope,
       median(reported_deaths + slope * (last_year::DOUBLE - year)) AS last_level
FROM counts JOIN slopes USING (entity)
GROUP BY entity, last_year, slope
