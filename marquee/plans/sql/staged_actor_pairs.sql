-- Every token occurrence of the stars list of each current film, repeats kept.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
)
SELECT movie_id, unnest(string_split(stars, ', ')) AS actor_name
FROM current
WHERE stars IS NOT NULL
