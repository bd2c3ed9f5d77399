-- Films, share and exact mean gross per certificate.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL)
SELECT certificate, count(*)::BIGINT AS films,
       count(*) / (SELECT count(*) FROM star)::DOUBLE AS share,
       ((sign(sum(coalesce(gross_millions, 0))) * ((2 * abs(CAST(sum(coalesce(gross_millions, 0)) * 100 AS HUGEINT)) + count(coalesce(gross_millions, 0))) // (2 * count(coalesce(gross_millions, 0)))))::DECIMAL(38,0) * 0.01)::DECIMAL(20,2) AS avg_gross_millions
FROM star
GROUP BY certificate
