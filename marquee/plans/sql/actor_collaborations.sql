-- Shared films per unordered pair of different actors.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL),
actors AS (SELECT DISTINCT movie_id, unnest(string_split(stars, ', ')) AS actor_name FROM star WHERE stars IS NOT NULL)
SELECT a.actor_name AS actor_a, b.actor_name AS actor_b, count(*)::BIGINT AS shared_movies
FROM actors a JOIN actors b ON a.movie_id = b.movie_id AND a.actor_name < b.actor_name
GROUP BY ALL
