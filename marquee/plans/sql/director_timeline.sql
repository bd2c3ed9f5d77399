-- Yearly output and running film count per director.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL),
t AS (
    SELECT director AS director_name, year, count(*)::BIGINT AS films, ((sign(sum(rating)) * ((2 * abs(CAST(sum(rating) * 100 AS HUGEINT)) + count(rating)) // (2 * count(rating))))::DECIMAL(38,0) * 0.01)::DECIMAL(10,2) AS avg_rating,
           sum(votes)::BIGINT AS total_votes, sum(coalesce(gross_millions, 0))::DECIMAL(20,2) AS total_gross_millions
    FROM star WHERE year IS NOT NULL GROUP BY director, year
)
SELECT *, sum(films) OVER (PARTITION BY director_name ORDER BY year)::BIGINT AS films_to_date FROM t
