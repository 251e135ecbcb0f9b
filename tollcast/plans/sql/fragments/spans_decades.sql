(SELECT max(year)::BIGINT - min(year) >= 10 FROM stored_predictions)
