-- Null required fields among current films.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
c AS (
SELECT 'movie_id' AS column_name, (SELECT count(*) FILTER (WHERE movie_id IS NULL) FROM current)::BIGINT AS null_count
UNION ALL
SELECT 'title' AS column_name, (SELECT count(*) FILTER (WHERE title IS NULL) FROM current)::BIGINT AS null_count
UNION ALL
SELECT 'year' AS column_name, (SELECT count(*) FILTER (WHERE year IS NULL) FROM current)::BIGINT AS null_count
UNION ALL
SELECT 'rating' AS column_name, (SELECT count(*) FILTER (WHERE rating IS NULL) FROM current)::BIGINT AS null_count
)
SELECT column_name, null_count, null_count = 0 AS passed FROM c
