avg(coalesce(model_r2, 0)) FILTER (NOT isnan(coalesce(model_r2, 0)))
