-- Fact staging: natural keys and measures of each current film.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
)
SELECT movie_id, director, votes, coalesce(gross_millions, 0)::DECIMAL(10,2) AS gross_millions,
       NULL::DECIMAL(10,4) AS revenue_per_vote
FROM current
