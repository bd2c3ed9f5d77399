-- Salted SHA-256 of director and cast.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
)
SELECT movie_id, sha256('k7-film-salt' || director) AS director_masked, sha256('k7-film-salt' || stars) AS stars_masked
FROM current
