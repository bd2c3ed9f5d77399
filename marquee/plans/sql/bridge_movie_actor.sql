-- Distinct (film key, stars token key) pairs.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
movies AS (SELECT row_number() OVER (ORDER BY movie_id) AS movie_key, movie_id FROM current),
tokens AS (
    SELECT movie_id, unnest(string_split(stars, ', ')) AS token,
           unnest(generate_series(1, len(string_split(stars, ', ')))) AS pos
    FROM current WHERE stars IS NOT NULL
),
dim AS (SELECT row_number() OVER (ORDER BY min((movie_id, pos))) AS actor_key, token FROM tokens GROUP BY token)
SELECT DISTINCT m.movie_key, d.actor_key
FROM tokens t JOIN movies m ON t.movie_id = m.movie_id JOIN dim d ON t.token = d.token
