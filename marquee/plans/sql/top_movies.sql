-- Ten highest-grossing and ten most-voted films.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL),
boards AS (
    SELECT 'gross' AS board, movie_id, title, coalesce(gross_millions, 0)::DECIMAL(20,2) AS value FROM star
    UNION ALL SELECT 'votes', movie_id, title, votes::DECIMAL(20,2) FROM star WHERE votes IS NOT NULL
)
SELECT board, rank::INTEGER AS rank, movie_id, title, value FROM (
    SELECT *, row_number() OVER (PARTITION BY board ORDER BY value DESC, movie_id) AS rank FROM boards)
WHERE rank <= 10
