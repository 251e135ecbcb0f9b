(abs(predicted_deaths - reported_deaths) / reported_deaths)
