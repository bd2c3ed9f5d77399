-- Film history after closing changed current versions and opening new ones at 2026-12-01.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
batch AS (SELECT movie_id, title, year, certificate, runtime_minutes, rating, coalesce(metascore, 0)::DECIMAL(5,2) AS metascore, description FROM current),
closing AS (
    SELECT o.movie_id FROM film_versions o JOIN batch n ON n.movie_id = o.movie_id
    WHERE o.is_current AND NOT (n.title IS NOT DISTINCT FROM o.title AND n.year IS NOT DISTINCT FROM o.year AND n.certificate IS NOT DISTINCT FROM o.certificate AND n.runtime_minutes IS NOT DISTINCT FROM o.runtime_minutes AND n.rating IS NOT DISTINCT FROM o.rating AND n.metascore IS NOT DISTINCT FROM o.metascore)
),
opening AS (
    SELECT movie_id FROM closing
    UNION ALL
    SELECT movie_id FROM batch WHERE movie_id NOT IN (SELECT movie_id FROM film_versions)
)
SELECT movie_id, title, year, certificate, runtime_minutes, rating, metascore, valid_from,
       CASE WHEN is_current AND movie_id IN (SELECT movie_id FROM closing) THEN TIMESTAMP '2026-12-01 00:00:00' ELSE valid_to END AS valid_to,
       CASE WHEN is_current AND movie_id IN (SELECT movie_id FROM closing) THEN false ELSE is_current END AS is_current
FROM film_versions
UNION ALL
SELECT movie_id, title, year, certificate, runtime_minutes, rating, metascore, TIMESTAMP '2026-12-01 00:00:00', NULL::TIMESTAMP, true
FROM batch WHERE movie_id IN (SELECT movie_id FROM opening)
