SELECT ['code_decade', 'code', 'decade', 'all'][grouping(code, decade) + 1] AS grain, code, decade, $death_sums,
       count(*) AS row_count, count(DISTINCT entity) AS entity_count
FROM (SELECT * REPLACE ($known_code AS code), $decade AS decade FROM $shown)
GROUP BY CUBE (code, decade)
HAVING count(*) > 0
