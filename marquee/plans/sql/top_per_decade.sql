-- Three highest-grossing films per decade.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL)
SELECT decade, rank::INTEGER AS rank, movie_id, title, gross_millions FROM (
    SELECT (year // 10 * 10)::INTEGER AS decade, movie_id, title,
           coalesce(gross_millions, 0)::DECIMAL(10,2) AS gross_millions,
           row_number() OVER (PARTITION BY year // 10 * 10 ORDER BY coalesce(gross_millions, 0) DESC, movie_id) AS rank
    FROM star)
WHERE rank <= 3
