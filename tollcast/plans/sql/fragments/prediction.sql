CASE WHEN mean_deaths IS NOT NULL THEN greatest(0, mean_deaths + $slope * (year - mean_year)) END
