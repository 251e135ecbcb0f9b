WITH reports AS (SELECT *, $key_number % 5 AS fold FROM observations WHERE $is_complete),
grid AS (
    SELECT * FROM unnest([0.01, 0.1, 1, 10, 100]::DOUBLE[]) s(strength), unnest([0, 0.5, 0.8, 1]::DOUBLE[]) a(l1_share)
),
-- No row lies in fold 5, so holding it out gives the fit to all rows.
fits AS (SELECT held_out, $line_statistics FROM range(6) f(held_out) JOIN reports ON fold <> held_out GROUP BY held_out),
lines AS (
    SELECT *, CASE WHEN sx = 0 OR sy = 0 THEN 0
                   ELSE sign(cov) * greatest(abs(cov) / sx - l1_share * strength, 0)
                        / (sx * (1 + (1 - l1_share) * strength / sy)) END AS slope
    FROM grid, fits
),
-- Means are taken in a fixed order, so that equal lines tie exactly.
errors AS (
    SELECT strength, l1_share,
           sqrt(avg((greatest(0, mean_deaths + slope * (year - mean_year)) - reported_deaths) ** 2 ORDER BY obs_id))
               AS rmse
    FROM lines JOIN reports ON fold = held_out GROUP BY strength, l1_share, held_out
)
SELECT strength, l1_share, cv_rmse, slope,
       row_number() OVER (ORDER BY cv_rmse, strength, l1_share) = 1 AS is_best
FROM grid
LEFT JOIN (SELECT strength, l1_share, avg(rmse ORDER BY rmse) AS cv_rmse FROM errors GROUP BY ALL)
    USING (strength, l1_share)
LEFT JOIN (SELECT strength, l1_share, slope FROM lines WHERE held_out = 5) USING (strength, l1_share)
