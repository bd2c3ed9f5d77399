-- Years whose gross exceeds twice the mean of the three previous years present.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL),
y AS (SELECT year, sum(coalesce(gross_millions, 0))::DECIMAL(20,2) AS total_gross_millions FROM star WHERE year IS NOT NULL GROUP BY year),
b AS (SELECT y.year, y.total_gross_millions,
             (SELECT avg(p.total_gross_millions::DOUBLE) FROM y p WHERE p.year BETWEEN y.year - 3 AND y.year - 1) AS baseline
      FROM y)
SELECT year, total_gross_millions, baseline,
       coalesce(baseline IS NOT NULL AND total_gross_millions::DOUBLE > 2 * baseline, false) AS is_spike
FROM b
