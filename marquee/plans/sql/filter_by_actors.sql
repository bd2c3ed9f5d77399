-- Films with any, or all, of the two actors with the most films.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL),
actors AS (SELECT DISTINCT movie_id, unnest(string_split(stars, ', ')) AS actor_name FROM star WHERE stars IS NOT NULL),
chosen AS (SELECT actor_name FROM actors GROUP BY actor_name ORDER BY count(*) DESC, actor_name LIMIT 2),
hits AS (SELECT a.movie_id, count(*) AS n FROM actors a JOIN chosen c ON a.actor_name = c.actor_name GROUP BY a.movie_id)
SELECT 'any' AS mode, movie_id FROM hits
UNION ALL
SELECT 'all' AS mode, movie_id FROM hits WHERE n = (SELECT count(*) FROM chosen)
