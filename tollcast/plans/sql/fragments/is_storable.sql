($is_complete AND length(entity) <= 100 AND coalesce(length(code), 0) <= 10)
