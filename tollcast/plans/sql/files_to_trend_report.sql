WITH files AS ($landed_files),
reports AS (
    SELECT ingest_date AS batch_id, entity, year, reported_deaths
    FROM ($csv_reports) JOIN files USING (upload_id)
    WHERE $is_storable
),
years AS (SELECT year, $death_sums FROM ($scored_batches) WHERE reported_deaths >= 0 GROUP BY year)
SELECT *, $moving_averages FROM years WINDOW series AS ()
