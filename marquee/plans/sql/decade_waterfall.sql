-- Gross per decade with running totals.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL),
d AS (SELECT (year // 10 * 10)::INTEGER AS decade, sum(coalesce(gross_millions, 0))::DECIMAL(20,2) AS total_gross_millions
      FROM star WHERE year IS NOT NULL GROUP BY ALL)
SELECT decade, total_gross_millions,
       coalesce(sum(total_gross_millions) OVER (ORDER BY decade ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DECIMAL(20,2) AS running_start,
       sum(total_gross_millions) OVER (ORDER BY decade ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(20,2) AS running_end
FROM d
ORDER BY decade
