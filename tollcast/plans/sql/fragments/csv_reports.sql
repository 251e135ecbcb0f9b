-- The typed records of the CSV files in `files`.
WITH lines AS ($csv_lines),
picked AS (
    SELECT r.upload_id, r.record_no,
           r.cells[list_position(h.cells, 'Entity')] AS entity,
           r.cells[list_position(h.cells, 'Code')] AS code,
           r.cells[list_position(h.cells, 'Year')] AS year,
           r.cells[list_position(h.cells, 'Reported cholera deaths')] AS deaths
    FROM lines r JOIN lines h ON h.upload_id = r.upload_id AND h.record_no = 0
    WHERE r.record_no > 0
)
SELECT upload_id, record_no, nullif(entity, '') AS entity, nullif(code, '') AS code,
       CASE WHEN regexp_full_match(year, '-?[0-9]+(\.0)?') THEN try_cast(year AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(deaths, '-?[0-9]+(\.0)?') THEN try_cast(deaths AS INTEGER) END AS reported_deaths
FROM picked
