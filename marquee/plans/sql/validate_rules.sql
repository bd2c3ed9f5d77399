-- Current films breaking each value rule; nulls never fail.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
c AS (
SELECT 'year_range' AS rule, (SELECT count(*) FILTER (WHERE year NOT BETWEEN 1900 AND 2024) FROM current)::BIGINT AS failed_rows
UNION ALL
SELECT 'rating_range' AS rule, (SELECT count(*) FILTER (WHERE rating NOT BETWEEN 0 AND 10) FROM current)::BIGINT AS failed_rows
UNION ALL
SELECT 'runtime_positive' AS rule, (SELECT count(*) FILTER (WHERE runtime_minutes <= 0) FROM current)::BIGINT AS failed_rows
UNION ALL
SELECT 'votes_non_negative' AS rule, (SELECT count(*) FILTER (WHERE votes < 0) FROM current)::BIGINT AS failed_rows
UNION ALL
SELECT 'gross_non_negative' AS rule, (SELECT count(*) FILTER (WHERE gross_millions < 0) FROM current)::BIGINT AS failed_rows
)
SELECT rule, failed_rows, failed_rows = 0 AS passed FROM c
