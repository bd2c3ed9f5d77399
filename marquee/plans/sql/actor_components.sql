-- Connected groups of actors linked by shared films, by transitive closure.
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
reach(a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
),
comp AS (SELECT a AS actor_name, min(b) AS component FROM reach GROUP BY a)
SELECT actor_name, component, count(*) OVER (PARTITION BY component)::BIGINT AS component_size FROM comp
