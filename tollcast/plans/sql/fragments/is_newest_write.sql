row_number() OVER (PARTITION BY entity, year ORDER BY created_at DESC NULLS LAST, id DESC) = 1
