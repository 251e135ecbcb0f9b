WITH reported AS (
    SELECT entity, year, lead(year) OVER (PARTITION BY entity ORDER BY year) AS next_year
    FROM (SELECT DISTINCT entity, year FROM observations WHERE $is_complete)
)
SELECT entity, year + 1 AS gap_start, next_year - 1 AS gap_end, next_year::BIGINT - year - 1 AS missing_years
FROM reported
WHERE missing_years > 0
