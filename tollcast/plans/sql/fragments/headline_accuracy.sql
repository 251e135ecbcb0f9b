least(100, greatest(0, 100 * CASE
    WHEN $mean_r2 > 0 THEN $mean_r2
    ELSE coalesce(1 - avg($relative_error) FILTER (reported_deaths > 0 AND predicted_deaths > 0), 0)
END))
