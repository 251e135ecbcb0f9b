(SELECT * FROM stored_predictions WHERE reported_deaths >= 0)
