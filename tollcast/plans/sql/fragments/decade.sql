(floor(year / 10) * 10)::BIGINT
