SELECT entity, sum(reported_deaths)::BIGINT AS total_cases, count(DISTINCT year) AS year_count,
       $headline_accuracy AS accuracy,
       CASE WHEN $mean_r2 > 0 THEN 'r2'
            WHEN bool_or(reported_deaths > 0 AND predicted_deaths > 0) THEN 'error'
            ELSE 'none' END AS basis
FROM $shown
GROUP BY entity
