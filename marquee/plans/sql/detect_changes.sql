-- Change type of every film in the catalog or the current feed.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
batch AS (SELECT movie_id, title, year, certificate, runtime_minutes, rating, coalesce(metascore, 0)::DECIMAL(5,2) AS metascore, description FROM current)
SELECT coalesce(n.movie_id, o.movie_id) AS movie_id,
       CASE WHEN o.movie_id IS NULL THEN 'insert' WHEN n.movie_id IS NULL THEN 'delete'
            WHEN n.title IS NOT DISTINCT FROM o.title AND n.year IS NOT DISTINCT FROM o.year AND n.certificate IS NOT DISTINCT FROM o.certificate AND n.runtime_minutes IS NOT DISTINCT FROM o.runtime_minutes AND n.rating IS NOT DISTINCT FROM o.rating AND n.metascore IS NOT DISTINCT FROM o.metascore AND n.description IS NOT DISTINCT FROM o.description THEN 'unchanged' ELSE 'update' END AS change_type
FROM batch n FULL OUTER JOIN film_catalog o ON n.movie_id = o.movie_id
