-- Movie staging: current films with missing metascore and gross stored as 0.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
)
SELECT movie_id, title, year, certificate, runtime_minutes, genre, rating,
       coalesce(metascore, 0)::DECIMAL(5,2) AS metascore, description, director, stars, votes,
       coalesce(gross_millions, 0)::DECIMAL(10,2) AS gross_millions
FROM current
