SELECT code, sum(reported_deaths)::BIGINT AS total_deaths FROM $shown WHERE $known_code IS NOT NULL GROUP BY code
