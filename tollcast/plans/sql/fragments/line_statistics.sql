avg(year) AS mean_year, avg(reported_deaths) AS mean_deaths, covar_pop(year, reported_deaths) AS cov,
stddev_pop(year) AS sx, stddev_pop(reported_deaths) AS sy
