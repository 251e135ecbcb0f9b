SELECT selection_id, $decade AS decade, sum(reported_deaths)::BIGINT AS total_deaths,
       count(DISTINCT entity) AS entity_count
FROM $selected
WHERE $spans_decades
GROUP BY selection_id, decade
