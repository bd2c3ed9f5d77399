-- Latest delivered version of every film.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
)
SELECT movie_id, source_file, line_no, title, year, certificate, runtime_minutes, genre, rating,
       metascore, description, director, stars, votes, gross_millions
FROM current
