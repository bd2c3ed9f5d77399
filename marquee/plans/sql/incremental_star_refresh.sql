-- Members of the seven core tables before and after the last delivery day, by natural key.
WITH last_day AS (SELECT max(load_date) AS day FROM film_feed),
ranked AS (
    SELECT f.*, load_date = day AS new, row_number() OVER (
        PARTITION BY movie_id, load_date = day ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
    FROM film_feed f, last_day
),
films AS (SELECT * FROM ranked WHERE rn = 1),
-- Films of the last day replace what was linked to them before.
states AS (
    SELECT 'before' AS state, * FROM films WHERE NOT new
    UNION ALL
    SELECT 'after', * FROM films o WHERE new OR NOT EXISTS (FROM films n WHERE n.new AND n.movie_id = o.movie_id)
),
members AS (
    SELECT s.state, 'dim_movies' AS table_name, movie_id AS a, '' AS b FROM film_catalog, (VALUES ('before'), ('after')) s(state)
    UNION SELECT state, 'dim_movies', movie_id, '' FROM states
    UNION SELECT state, 'dim_directors', director, '' FROM states WHERE director IS NOT NULL
    UNION SELECT 'after', 'dim_directors', director, '' FROM films WHERE director IS NOT NULL
    UNION SELECT state, 'dim_genres', unnest(string_split(genre, ', ')), '' FROM states
    UNION SELECT 'after', 'dim_genres', unnest(string_split(genre, ', ')), '' FROM films
    UNION SELECT state, 'dim_actors', unnest(string_split(stars, ', ')), '' FROM states
    UNION SELECT 'after', 'dim_actors', unnest(string_split(stars, ', ')), '' FROM films
    UNION SELECT state, 'fact_movie_performance', movie_id, '' FROM states WHERE director IS NOT NULL
    UNION SELECT state, 'bridge_movie_genre', movie_id, unnest(string_split(genre, ', ')) FROM states
    UNION SELECT state, 'bridge_movie_actor', movie_id, unnest(string_split(stars, ', ')) FROM states
),
compared AS (
    SELECT table_name, a, b, bool_or(state = 'before') AS old, bool_or(state = 'after') AS new
    FROM members GROUP BY ALL
)
SELECT table_name, count(*) FILTER (old) AS rows_before, count(*) FILTER (new AND NOT old) AS rows_added,
       count(*) FILTER (old AND NOT new) AS rows_removed, count(*) FILTER (new) AS rows_after
FROM compared GROUP BY table_name
