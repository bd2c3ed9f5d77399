-- Top directors by revenue, film count and mean rating.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL),
per AS (
    SELECT director AS director_name, sum(coalesce(gross_millions, 0))::DECIMAL(20,2) AS revenue,
           count(*)::DECIMAL(20,2) AS films, ((sign(sum(rating)) * ((2 * abs(CAST(sum(rating) * 100 AS HUGEINT)) + count(rating)) // (2 * count(rating))))::DECIMAL(38,0) * 0.01)::DECIMAL(20,2) AS rating
    FROM star GROUP BY director
),
boards AS (
    SELECT 'revenue' AS board, director_name, revenue AS value, 10 AS k FROM per
    UNION ALL SELECT 'prolific', director_name, films, 10 FROM per
    UNION ALL SELECT 'rating', director_name, rating, 20 FROM per WHERE rating IS NOT NULL
)
SELECT board, rank::INTEGER AS rank, director_name, value FROM (
    SELECT *, row_number() OVER (PARTITION BY board ORDER BY value DESC, director_name) AS rank FROM boards)
WHERE rank <= k
