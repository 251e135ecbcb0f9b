SELECT min(year) AS min_year, max(year) AS max_year, max(reported_deaths) AS max_deaths,
       max(created_at) AS last_update, coalesce($spans_decades, false) AS show_decades
FROM stored_predictions
