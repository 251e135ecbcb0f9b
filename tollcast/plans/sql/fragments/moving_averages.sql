CASE WHEN count(*) OVER series >= 3 THEN avg(reported_deaths) OVER (series ORDER BY year ROWS 4 PRECEDING) END
    AS reported_average,
CASE WHEN count(*) OVER series >= 3 THEN avg(predicted_deaths) OVER (series ORDER BY year ROWS 4 PRECEDING) END
    AS predicted_average
