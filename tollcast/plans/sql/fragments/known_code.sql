CASE WHEN code NOT IN ('NaN', '"NaN"') THEN code END
