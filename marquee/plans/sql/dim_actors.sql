-- Distinct stars tokens keyed by first occurrence (films by movie_id, lists left to right).
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
tokens AS (
    SELECT movie_id, unnest(string_split(stars, ', ')) AS token,
           unnest(generate_series(1, len(string_split(stars, ', ')))) AS pos
    FROM current
    WHERE stars IS NOT NULL
)
SELECT row_number() OVER (ORDER BY min((movie_id, pos))) AS actor_key, token AS actor_name
FROM tokens
GROUP BY token
