-- Performance fact: one row per current film with a director, keys resolved.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
movies AS (SELECT row_number() OVER (ORDER BY movie_id) AS movie_key, * FROM current),
directors AS (
    SELECT row_number() OVER (ORDER BY min(movie_id)) AS director_key, director
    FROM current WHERE director IS NOT NULL GROUP BY director
)
SELECT m.movie_key AS performance_key, m.movie_key, d.director_key, m.votes,
       coalesce(m.gross_millions, 0)::DECIMAL(10,2) AS gross_millions
FROM movies m JOIN directors d ON m.director = d.director
