-- Gross per vote, rounded half away from zero to four places.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
)
SELECT movie_id, coalesce(gross_millions, 0)::DECIMAL(10,2) AS gross_millions, votes,
       CASE WHEN votes IS NULL OR votes = 0 THEN 0::DECIMAL(10,4)
            ELSE ((sign(coalesce(gross_millions, 0)) * sign(votes)
                  * ((2 * abs(CAST(coalesce(gross_millions, 0) * 100 AS HUGEINT)) * 100 + abs(votes)) // (2 * abs(votes))))::DECIMAL(38,0)
                  * 0.0001)::DECIMAL(10,4) END AS revenue_per_vote
FROM current
