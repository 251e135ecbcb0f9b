WITH usable AS (
    SELECT DISTINCT *, regexp_replace(trim(lower(nfc_normalize(entity)), ' '), ' +', ' ', 'g') AS area
    FROM observations WHERE entity IS NOT NULL AND year BETWEEN 1900 AND 2099 AND reported_deaths >= 0
), names AS (
    SELECT area, entity FROM usable GROUP BY area, entity
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, entity) = 1
), kept AS (
    SELECT area, year, obs_id, reported_deaths::DOUBLE AS deaths FROM usable
    QUALIFY row_number() OVER (PARTITION BY area, year ORDER BY sent_at DESC NULLS LAST, obs_id DESC) = 1
), calendar AS (
    SELECT area, unnest(range(min(year), max(year) + 1))::INTEGER AS year FROM kept GROUP BY area
)
SELECT names.entity, c.year,
       a.deaths + (b.deaths - a.deaths) * (c.year - a.year) / greatest(b.year - a.year, 1) AS deaths,
       a.year < c.year AS is_filled, CASE WHEN a.year = c.year THEN a.obs_id END AS obs_id
FROM calendar c
ASOF JOIN kept a ON c.area = a.area AND c.year >= a.year
ASOF JOIN kept b ON c.area = b.area AND c.year <= b.year
JOIN names ON names.area = c.area
