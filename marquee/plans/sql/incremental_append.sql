-- Current films not in the catalog, keyed after the largest stored key.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
batch AS (SELECT movie_id, title, year, certificate, runtime_minutes, rating, coalesce(metascore, 0)::DECIMAL(5,2) AS metascore, description FROM current)
SELECT (SELECT coalesce(max(movie_key), 0) FROM film_catalog) + row_number() OVER (ORDER BY movie_id) AS movie_key,
       movie_id, title, year, certificate, runtime_minutes, rating, metascore, description
FROM batch
WHERE movie_id NOT IN (SELECT movie_id FROM film_catalog)
