sum(reported_deaths)::BIGINT AS reported_deaths, sum(predicted_deaths) AS predicted_deaths
