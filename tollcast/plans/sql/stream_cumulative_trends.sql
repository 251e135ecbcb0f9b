SELECT entity, row_count, mean_year, mean_deaths, $slope AS slope
FROM (SELECT entity, count(*) AS row_count, $line_statistics FROM observations WHERE $is_complete GROUP BY entity)
