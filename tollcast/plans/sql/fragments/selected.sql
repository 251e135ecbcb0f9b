(
    SELECT s.selection_id, p.*
    FROM selections s JOIN stored_predictions p
      ON (coalesce(len(s.entities), 0) = 0 OR list_contains(s.entities, p.entity))
     AND p.year BETWEEN coalesce(s.year_from, p.year) AND coalesce(s.year_to, p.year)
     AND p.reported_deaths >= coalesce(s.min_deaths, 0)
)
