-- Gross per year and change from the previous year present.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL),
y AS (SELECT year, sum(coalesce(gross_millions, 0))::DECIMAL(20,2) AS total_gross_millions FROM star WHERE year IS NOT NULL GROUP BY year)
SELECT year, total_gross_millions,
       (total_gross_millions - lag(total_gross_millions) OVER (ORDER BY year))::DECIMAL(20,2) AS change
FROM y
