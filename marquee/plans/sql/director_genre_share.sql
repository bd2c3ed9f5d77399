-- Films per director and genre, and their share of the director's films.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL),
genres AS (SELECT DISTINCT movie_id, unnest(string_split(genre, ', ')) AS genre_name FROM star WHERE genre IS NOT NULL),
per_director AS (SELECT director, count(*) AS n FROM star GROUP BY director)
SELECT s.director AS director_name, g.genre_name, count(*)::BIGINT AS films,
       count(*)::DOUBLE / max(p.n) AS share
FROM genres g JOIN star s USING (movie_id) JOIN per_director p ON p.director = s.director
GROUP BY s.director, g.genre_name
