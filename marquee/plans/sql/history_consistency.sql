-- Problems of the stored film history per film: gaps, open versions not last,
-- current-version counts other than one, and current values that differ from the catalog.
WITH ordered AS (
    SELECT movie_id, valid_to, is_current,
           lead(valid_from) OVER (PARTITION BY movie_id ORDER BY valid_from, version_id) AS next_from
    FROM film_versions
),
per_film AS (
    SELECT movie_id,
           count(*) FILTER (WHERE next_from IS NOT NULL AND valid_to IS NOT NULL AND valid_to <> next_from) AS gap,
           count(*) FILTER (WHERE next_from IS NOT NULL AND valid_to IS NULL) AS open_not_last,
           count(*) FILTER (WHERE is_current) AS current_versions
    FROM ordered
    GROUP BY movie_id
),
differ AS (
    SELECT v.movie_id, count(*) AS values_differ
    FROM film_versions v JOIN film_catalog c ON v.movie_id = c.movie_id
    WHERE v.is_current
      AND NOT (v.title IS NOT DISTINCT FROM c.title AND v.year IS NOT DISTINCT FROM c.year
               AND v.certificate IS NOT DISTINCT FROM c.certificate
               AND v.runtime_minutes IS NOT DISTINCT FROM c.runtime_minutes
               AND v.rating IS NOT DISTINCT FROM c.rating AND v.metascore IS NOT DISTINCT FROM c.metascore)
    GROUP BY v.movie_id
)
SELECT movie_id, 'gap' AS problem, gap::BIGINT AS detail FROM per_film WHERE gap > 0
UNION ALL SELECT movie_id, 'open_not_last', open_not_last::BIGINT FROM per_film WHERE open_not_last > 0
UNION ALL SELECT movie_id, 'current_count', current_versions::BIGINT FROM per_film WHERE current_versions <> 1
UNION ALL SELECT movie_id, 'values_differ', values_differ::BIGINT FROM differ
