(100 - 100 * avg($relative_error) FILTER (reported_deaths > 0))
