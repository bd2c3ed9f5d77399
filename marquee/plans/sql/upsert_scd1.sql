-- The catalog merged with the current feed: changed films overwritten, new films appended.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
batch AS (SELECT movie_id, title, year, certificate, runtime_minutes, rating, coalesce(metascore, 0)::DECIMAL(5,2) AS metascore, description FROM current),
j AS (SELECT o.*, n.movie_id AS n_id, n.title AS n_title, n.year AS n_year, n.certificate AS n_certificate,
             n.runtime_minutes AS n_runtime_minutes, n.rating AS n_rating, n.metascore AS n_metascore,
             n.description AS n_description,
             n.movie_id IS NOT NULL AND NOT (n.title IS NOT DISTINCT FROM o.title AND n.year IS NOT DISTINCT FROM o.year AND n.certificate IS NOT DISTINCT FROM o.certificate AND n.runtime_minutes IS NOT DISTINCT FROM o.runtime_minutes AND n.rating IS NOT DISTINCT FROM o.rating AND n.metascore IS NOT DISTINCT FROM o.metascore AND n.description IS NOT DISTINCT FROM o.description) AS changed
      FROM film_catalog o LEFT JOIN batch n ON n.movie_id = o.movie_id)
SELECT movie_key, movie_id,
       CASE WHEN changed THEN n_title ELSE title END AS title,
       CASE WHEN changed THEN n_year ELSE year END AS year,
       CASE WHEN changed THEN n_certificate ELSE certificate END AS certificate,
       CASE WHEN changed THEN n_runtime_minutes ELSE runtime_minutes END AS runtime_minutes,
       CASE WHEN changed THEN n_rating ELSE rating END AS rating,
       CASE WHEN changed THEN n_metascore ELSE metascore END AS metascore,
       CASE WHEN changed THEN n_description ELSE description END AS description,
       created_at, CASE WHEN changed THEN TIMESTAMP '2026-12-01 00:00:00' ELSE updated_at END AS updated_at
FROM j
UNION ALL
SELECT (SELECT coalesce(max(movie_key), 0) FROM film_catalog) + row_number() OVER (ORDER BY movie_id),
       movie_id, title, year, certificate, runtime_minutes, rating, metascore, description,
       TIMESTAMP '2026-12-01 00:00:00', TIMESTAMP '2026-12-01 00:00:00'
FROM batch
WHERE movie_id NOT IN (SELECT movie_id FROM film_catalog)
