-- Films inserted, updated and unchanged per delivery day, days applied in date order.
WITH batches AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT movie_id, load_date, title, year, certificate, runtime_minutes, rating,
               coalesce(metascore, 0)::DECIMAL(5,2) AS metascore, description,
               row_number() OVER (PARTITION BY movie_id, load_date ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
ordered AS (
    SELECT b.*,
           lag(title) OVER w AS p_title,
           lag(year) OVER w AS p_year,
           lag(certificate) OVER w AS p_certificate,
           lag(runtime_minutes) OVER w AS p_runtime_minutes,
           lag(rating) OVER w AS p_rating,
           lag(metascore) OVER w AS p_metascore,
           lag(description) OVER w AS p_description,
           row_number() OVER w AS k
    FROM batches b
    WINDOW w AS (PARTITION BY movie_id ORDER BY load_date)
),
status AS (
    SELECT o.load_date,
           CASE WHEN o.k = 1 AND c.movie_id IS NULL THEN 'inserted'
                WHEN o.k = 1 THEN CASE WHEN o.title IS NOT DISTINCT FROM c.title AND o.year IS NOT DISTINCT FROM c.year AND o.certificate IS NOT DISTINCT FROM c.certificate AND o.runtime_minutes IS NOT DISTINCT FROM c.runtime_minutes AND o.rating IS NOT DISTINCT FROM c.rating AND o.metascore IS NOT DISTINCT FROM coalesce(c.metascore, 0) AND o.description IS NOT DISTINCT FROM c.description THEN 'unchanged' ELSE 'updated' END
                ELSE CASE WHEN o.title IS NOT DISTINCT FROM o.p_title AND o.year IS NOT DISTINCT FROM o.p_year AND o.certificate IS NOT DISTINCT FROM o.p_certificate AND o.runtime_minutes IS NOT DISTINCT FROM o.p_runtime_minutes AND o.rating IS NOT DISTINCT FROM o.p_rating AND o.metascore IS NOT DISTINCT FROM o.p_metascore AND o.description IS NOT DISTINCT FROM o.p_description THEN 'unchanged' ELSE 'updated' END
           END AS s
    FROM ordered o LEFT JOIN film_catalog c ON o.movie_id = c.movie_id
)
SELECT load_date, count(*) FILTER (WHERE s = 'inserted')::BIGINT AS inserted,
       count(*) FILTER (WHERE s = 'updated')::BIGINT AS updated,
       count(*) FILTER (WHERE s = 'unchanged')::BIGINT AS unchanged
FROM status
GROUP BY load_date
ORDER BY load_date
