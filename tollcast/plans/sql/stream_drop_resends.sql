SELECT DISTINCT entity, $known_code AS code, year, reported_deaths FROM observations WHERE $is_complete
