sqrt(avg((predicted - reported_deaths) ** 2)) AS rmse,
CASE WHEN rmse IS NULL THEN NULL
     WHEN min(reported_deaths) < max(reported_deaths) THEN 1 - rmse ** 2 / var_pop(reported_deaths)
     WHEN rmse > 0 THEN '-Infinity'::DOUBLE
     ELSE 'NaN'::DOUBLE END AS r2
