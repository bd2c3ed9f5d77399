-- Films per actor and director.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL),
actors AS (SELECT DISTINCT movie_id, unnest(string_split(stars, ', ')) AS actor_name FROM star WHERE stars IS NOT NULL)
SELECT a.actor_name, s.director AS director_name, count(*)::BIGINT AS films
FROM actors a JOIN star s ON a.movie_id = s.movie_id
GROUP BY ALL
