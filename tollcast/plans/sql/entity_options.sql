SELECT entity, row_number() OVER (ORDER BY entity) AS option_no, option_no <= 5 AS is_default
FROM (SELECT DISTINCT entity FROM stored_predictions)
