-- Rating spread per certificate with linearly interpolated quartiles.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL)
SELECT certificate, min(rating)::DOUBLE AS min_rating,
       quantile_cont(rating::DOUBLE, 0.25) AS q1, quantile_cont(rating::DOUBLE, 0.5) AS median,
       quantile_cont(rating::DOUBLE, 0.75) AS q3, max(rating)::DOUBLE AS max_rating
FROM star
GROUP BY certificate
