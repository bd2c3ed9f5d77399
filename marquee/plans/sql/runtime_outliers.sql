-- Films beyond 1.5 interquartile ranges outside the quartiles.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
q AS (SELECT quantile_cont(runtime_minutes, 0.25) AS q1, quantile_cont(runtime_minutes, 0.75) AS q3 FROM current),
fences AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT movie_id, runtime_minutes, lower_fence, upper_fence
FROM current, fences
WHERE runtime_minutes < lower_fence OR runtime_minutes > upper_fence
