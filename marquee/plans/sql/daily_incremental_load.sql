-- The catalog after applying every delivery day in date order (timestamps left out).
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
batch AS (SELECT movie_id, title, year, certificate, runtime_minutes, rating, coalesce(metascore, 0)::DECIMAL(5,2) AS metascore, description FROM current),
first_day AS (SELECT movie_id, min(load_date) AS d FROM film_feed GROUP BY movie_id)
SELECT o.movie_key, o.movie_id,
       CASE WHEN n.movie_id IS NOT NULL THEN n.title ELSE o.title END AS title,
       CASE WHEN n.movie_id IS NOT NULL THEN n.year ELSE o.year END AS year,
       CASE WHEN n.movie_id IS NOT NULL THEN n.certificate ELSE o.certificate END AS certificate,
       CASE WHEN n.movie_id IS NOT NULL THEN n.runtime_minutes ELSE o.runtime_minutes END AS runtime_minutes,
       CASE WHEN n.movie_id IS NOT NULL THEN n.rating ELSE o.rating END AS rating,
       CASE WHEN n.movie_id IS NOT NULL THEN n.metascore ELSE o.metascore END AS metascore,
       CASE WHEN n.movie_id IS NOT NULL THEN n.description ELSE o.description END AS description
FROM film_catalog o LEFT JOIN batch n ON n.movie_id = o.movie_id
UNION ALL
SELECT (SELECT coalesce(max(movie_key), 0) FROM film_catalog) + row_number() OVER (ORDER BY f.d, b.movie_id),
       b.movie_id, b.title, b.year, b.certificate, b.runtime_minutes, b.rating, b.metascore, b.description
FROM batch b JOIN first_day f ON b.movie_id = f.movie_id
WHERE b.movie_id NOT IN (SELECT movie_id FROM film_catalog)
