-- The cells of every non-empty line of the CSV files in `files`; the header has record_no 0.
SELECT upload_id, record_no,
       [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
FROM (
    SELECT upload_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
    FROM (
        SELECT upload_id,
               [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
                IF line <> ''] AS lines
        FROM files
        WHERE contains(file_name, '.csv')
    )
)
