-- Director dimension keyed by the director's first film in movie_id order.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
)
SELECT row_number() OVER (ORDER BY min(movie_id)) AS director_key, director AS director_name
FROM current
WHERE director IS NOT NULL
GROUP BY director
