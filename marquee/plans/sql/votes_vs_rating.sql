-- Film counts per rating bin and number of vote digits.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL)
SELECT CASE WHEN rating >= 0 AND rating <= 10 THEN least(floor(rating)::INTEGER + 1, 10) END AS rating_bin,
       CASE WHEN votes = 0 THEN 0 ELSE length(votes::VARCHAR) END AS votes_bin,
       count(*)::BIGINT AS films
FROM star
WHERE votes >= 0 AND rating >= 0 AND rating <= 10
GROUP BY ALL
