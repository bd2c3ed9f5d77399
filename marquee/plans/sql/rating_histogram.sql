-- Films over ten rating bins of width one, empty bins as 0.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL),
bins AS (SELECT range::INTEGER AS bin FROM range(1, 11))
SELECT b.bin, count(s.movie_id)::BIGINT AS films
FROM bins b LEFT JOIN star s ON b.bin = CASE WHEN s.rating >= 0 AND s.rating <= 10 THEN least(floor(s.rating)::INTEGER + 1, 10) END
GROUP BY b.bin
ORDER BY b.bin
