(entity IS NOT NULL AND year IS NOT NULL AND reported_deaths IS NOT NULL)
