WITH whole AS (
    SELECT count(DISTINCT entity) AS option_count, min(year) AS min_year, max(year) AS max_year,
           max(reported_deaths) AS max_deaths, max(created_at) AS last_update
    FROM stored_predictions
), entities AS (
    SELECT selection_id, sum(total) FILTER (place <= 10) AS pie_deaths, max(accuracy) AS best_accuracy
    FROM (SELECT selection_id, sum(reported_deaths) AS total, $accuracy AS accuracy,
                 row_number() OVER (PARTITION BY selection_id ORDER BY total DESC) AS place
          FROM $selected GROUP BY selection_id, entity)
    GROUP BY selection_id
), pages AS (
    SELECT selection_id, count(id) AS table_rows, sum(reported_deaths) AS total_cases,
           sum(reported_deaths) FILTER ($known_code IS NOT NULL) AS map_deaths, count(DISTINCT year) AS trend_years,
           count(DISTINCT $decade) FILTER ($spans_decades) AS decade_count
    FROM selections LEFT JOIN $selected USING (selection_id) GROUP BY selection_id
)
SELECT selection_id, whole.*, table_rows, coalesce(total_cases, 0)::BIGINT AS total_cases,
       2 * table_rows AS line_points, coalesce(map_deaths, 0)::BIGINT AS map_deaths,
       coalesce(pie_deaths, 0)::BIGINT AS pie_deaths, trend_years, decade_count, best_accuracy
FROM whole, pages LEFT JOIN entities USING (selection_id)
