-- Short, medium or long label per film.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
)
SELECT movie_id, runtime_minutes,
       CASE WHEN runtime_minutes < 90 THEN 'short' WHEN runtime_minutes <= 150 THEN 'medium'
            WHEN runtime_minutes > 150 THEN 'long' END AS runtime_category
FROM current
