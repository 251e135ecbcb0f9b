SELECT entity, year, obs_id, $known_code AS code, reported_deaths, sent_at FROM $current_reports
