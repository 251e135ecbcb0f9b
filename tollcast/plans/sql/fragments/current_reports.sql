(
    SELECT * FROM observations WHERE $is_complete
    QUALIFY row_number() OVER (PARTITION BY entity, year ORDER BY sent_at DESC NULLS LAST, obs_id DESC) = 1
)
