CASE WHEN sx = 0 OR sy = 0 THEN 0 ELSE sign(cov) * greatest(abs(cov) / sx - 0.08, 0) / (sx * (1 + 0.02 / sy)) END
