WITH star AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1 AND director IS NOT NULL)
SELECT (year // 10 * 10)::INTEGER AS decade, certificate, count(*) AS films,
       count(*) / sum(count(*)) OVER (PARTITION BY year // 10 * 10) AS share
FROM star
GROUP BY year // 10 * 10, certificate
