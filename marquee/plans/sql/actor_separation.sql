-- Least number of shared-film links from the actor with the most films.
WITH RECURSIVE current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL),
cast_rows AS (SELECT DISTINCT movie_id, unnest(string_split(stars, ', ')) AS actor_name FROM star WHERE stars IS NOT NULL),
links AS (SELECT DISTINCT a.actor_name AS a, b.actor_name AS b FROM cast_rows a JOIN cast_rows b ON a.movie_id = b.movie_id),
seed AS (SELECT actor_name FROM cast_rows GROUP BY actor_name ORDER BY count(*) DESC, actor_name LIMIT 1),
bfs(actor_name, hops) AS (
    SELECT actor_name, 0 FROM seed
    UNION
    SELECT l.b, bfs.hops + 1 FROM bfs JOIN links l ON l.a = bfs.actor_name
    WHERE bfs.hops < (SELECT count(DISTINCT actor_name) FROM cast_rows)
)
SELECT actor_name, min(hops)::INTEGER AS hops FROM bfs GROUP BY actor_name
