-- The rule suite on every feed line and on the current films.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
r AS (
SELECT 'feed' AS stage, 'not_null_movie_id' AS rule, (SELECT count(*) FILTER (WHERE movie_id IS NULL) FROM film_feed)::BIGINT AS failed_rows
UNION ALL
SELECT 'feed' AS stage, 'not_null_title' AS rule, (SELECT count(*) FILTER (WHERE title IS NULL) FROM film_feed)::BIGINT AS failed_rows
UNION ALL
SELECT 'feed' AS stage, 'not_null_year' AS rule, (SELECT count(*) FILTER (WHERE year IS NULL) FROM film_feed)::BIGINT AS failed_rows
UNION ALL
SELECT 'feed' AS stage, 'not_null_rating' AS rule, (SELECT count(*) FILTER (WHERE rating IS NULL) FROM film_feed)::BIGINT AS failed_rows
UNION ALL
SELECT 'feed' AS stage, 'not_null_director' AS rule, (SELECT count(*) FILTER (WHERE director IS NULL) FROM film_feed)::BIGINT AS failed_rows
UNION ALL
SELECT 'feed' AS stage, 'not_null_genre' AS rule, (SELECT count(*) FILTER (WHERE genre IS NULL) FROM film_feed)::BIGINT AS failed_rows
UNION ALL
SELECT 'feed' AS stage, 'not_null_stars' AS rule, (SELECT count(*) FILTER (WHERE stars IS NULL) FROM film_feed)::BIGINT AS failed_rows
UNION ALL
SELECT 'feed' AS stage, 'year_range' AS rule, (SELECT count(*) FILTER (WHERE year NOT BETWEEN 1900 AND 2024) FROM film_feed)::BIGINT AS failed_rows
UNION ALL
SELECT 'feed' AS stage, 'rating_range' AS rule, (SELECT count(*) FILTER (WHERE rating NOT BETWEEN 0 AND 10) FROM film_feed)::BIGINT AS failed_rows
UNION ALL
SELECT 'feed' AS stage, 'runtime_positive' AS rule, (SELECT count(*) FILTER (WHERE runtime_minutes <= 0) FROM film_feed)::BIGINT AS failed_rows
UNION ALL
SELECT 'feed' AS stage, 'votes_non_negative' AS rule, (SELECT count(*) FILTER (WHERE votes < 0) FROM film_feed)::BIGINT AS failed_rows
UNION ALL
SELECT 'feed' AS stage, 'gross_non_negative' AS rule, (SELECT count(*) FILTER (WHERE gross_millions < 0) FROM film_feed)::BIGINT AS failed_rows
UNION ALL
SELECT 'feed' AS stage, 'unique_movie_id' AS rule, (coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM film_feed GROUP BY movie_id) WHERE n > 1), 0))::BIGINT AS failed_rows
UNION ALL
SELECT 'current' AS stage, 'not_null_movie_id' AS rule, (SELECT count(*) FILTER (WHERE movie_id IS NULL) FROM current)::BIGINT AS failed_rows
UNION ALL
SELECT 'current' AS stage, 'not_null_title' AS rule, (SELECT count(*) FILTER (WHERE title IS NULL) FROM current)::BIGINT AS failed_rows
UNION ALL
SELECT 'current' AS stage, 'not_null_year' AS rule, (SELECT count(*) FILTER (WHERE year IS NULL) FROM current)::BIGINT AS failed_rows
UNION ALL
SELECT 'current' AS stage, 'not_null_rating' AS rule, (SELECT count(*) FILTER (WHERE rating IS NULL) FROM current)::BIGINT AS failed_rows
UNION ALL
SELECT 'current' AS stage, 'not_null_director' AS rule, (SELECT count(*) FILTER (WHERE director IS NULL) FROM current)::BIGINT AS failed_rows
UNION ALL
SELECT 'current' AS stage, 'not_null_genre' AS rule, (SELECT count(*) FILTER (WHERE genre IS NULL) FROM current)::BIGINT AS failed_rows
UNION ALL
SELECT 'current' AS stage, 'not_null_stars' AS rule, (SELECT count(*) FILTER (WHERE stars IS NULL) FROM current)::BIGINT AS failed_rows
UNION ALL
SELECT 'current' AS stage, 'year_range' AS rule, (SELECT count(*) FILTER (WHERE year NOT BETWEEN 1900 AND 2024) FROM current)::BIGINT AS failed_rows
UNION ALL
SELECT 'current' AS stage, 'rating_range' AS rule, (SELECT count(*) FILTER (WHERE rating NOT BETWEEN 0 AND 10) FROM current)::BIGINT AS failed_rows
UNION ALL
SELECT 'current' AS stage, 'runtime_positive' AS rule, (SELECT count(*) FILTER (WHERE runtime_minutes <= 0) FROM current)::BIGINT AS failed_rows
UNION ALL
SELECT 'current' AS stage, 'votes_non_negative' AS rule, (SELECT count(*) FILTER (WHERE votes < 0) FROM current)::BIGINT AS failed_rows
UNION ALL
SELECT 'current' AS stage, 'gross_non_negative' AS rule, (SELECT count(*) FILTER (WHERE gross_millions < 0) FROM current)::BIGINT AS failed_rows
UNION ALL
SELECT 'current' AS stage, 'unique_movie_id' AS rule, (coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM current GROUP BY movie_id) WHERE n > 1), 0))::BIGINT AS failed_rows
)
SELECT stage, rule, failed_rows, failed_rows = 0 AS passed FROM r
