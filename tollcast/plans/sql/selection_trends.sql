SELECT *, $moving_averages
FROM (SELECT selection_id, year, $death_sums FROM $selected GROUP BY selection_id, year)
WINDOW series AS (PARTITION BY selection_id)
