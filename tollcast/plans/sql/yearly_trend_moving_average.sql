SELECT *, $moving_averages FROM (SELECT year, $death_sums FROM $shown GROUP BY year) WINDOW series AS ()
