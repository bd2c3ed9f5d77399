WITH star AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1 AND director IS NOT NULL)
SELECT certificate, min(g) AS min_gross, quantile_cont(g, 0.25) AS q1, quantile_cont(g, 0.5) AS median,
       quantile_cont(g, 0.75) AS q3, max(g) AS max_gross
FROM (SELECT certificate, coalesce(gross_millions, 0)::DOUBLE AS g FROM star)
GROUP BY certificate
