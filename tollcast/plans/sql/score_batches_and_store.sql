WITH reports AS (SELECT * EXCLUDE (sent_at) FROM observations WHERE $is_storable)
SELECT * FROM ($scored_batches)
