-- Each rated film against the mean rating of each of its genres.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL),
genres AS (SELECT DISTINCT movie_id, unnest(string_split(genre, ', ')) AS genre_name FROM star WHERE genre IS NOT NULL),
means AS (SELECT g.genre_name, avg(s.rating::DOUBLE) AS genre_avg FROM genres g JOIN star s USING (movie_id) GROUP BY ALL)
SELECT s.movie_id, g.genre_name, s.rating, m.genre_avg, s.rating::DOUBLE - m.genre_avg AS delta
FROM genres g JOIN star s USING (movie_id) JOIN means m USING (genre_name)
WHERE s.rating IS NOT NULL
