-- Percentile rank of every film by rating.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL),
rated AS (SELECT count(*) AS n FROM star WHERE rating IS NOT NULL)
SELECT movie_id, rating,
       CASE WHEN rating IS NULL THEN NULL
            WHEN (SELECT n FROM rated) = 1 THEN 0.0
            ELSE (SELECT count(*) FROM star t WHERE t.rating < s.rating)::DOUBLE / ((SELECT n FROM rated) - 1) END AS pct_rank
FROM star s
