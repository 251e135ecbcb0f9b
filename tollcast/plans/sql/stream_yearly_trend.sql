SELECT year, $death_sums,
       count(*) AS row_count, count(DISTINCT entity) AS entity_count, max(created_at) AS last_update
FROM $shown
GROUP BY year
