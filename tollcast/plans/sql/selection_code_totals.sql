SELECT selection_id, code, sum(reported_deaths)::BIGINT AS total_deaths
FROM $selected
WHERE $known_code IS NOT NULL
GROUP BY selection_id, code
