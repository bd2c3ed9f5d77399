-- Films rated more than three sample deviations from the mean.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
s AS (SELECT avg(rating::DOUBLE) AS m, stddev_samp(rating::DOUBLE) AS sd FROM current WHERE rating IS NOT NULL)
SELECT movie_id, rating, (rating::DOUBLE - m) / sd AS z_score
FROM current, s
WHERE rating IS NOT NULL AND sd IS NOT NULL AND sd <> 0 AND abs((rating::DOUBLE - m) / sd) > 3
