-- Tracked fields changed by each delivery day, days applied in date order.
WITH batches AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT movie_id, load_date, title, year, certificate, runtime_minutes, rating,
               coalesce(metascore, 0)::DECIMAL(5,2) AS metascore, description,
               row_number() OVER (PARTITION BY movie_id, load_date ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
ordered AS (
    SELECT b.*, lag(title::VARCHAR) OVER w AS p_title, lag(year::VARCHAR) OVER w AS p_year, lag(certificate::VARCHAR) OVER w AS p_certificate, lag(runtime_minutes::VARCHAR) OVER w AS p_runtime_minutes, lag(rating::VARCHAR) OVER w AS p_rating, lag(metascore::VARCHAR) OVER w AS p_metascore, lag(description::VARCHAR) OVER w AS p_description,
           row_number() OVER w AS k
    FROM batches b
    WINDOW w AS (PARTITION BY movie_id ORDER BY load_date)
),
with_before AS (
    SELECT o.*, (o.k > 1 OR c.movie_id IS NOT NULL) AS has_before,
           CASE WHEN o.k = 1 THEN c.title::VARCHAR ELSE o.p_title END AS before_title,
           CASE WHEN o.k = 1 THEN c.year::VARCHAR ELSE o.p_year END AS before_year,
           CASE WHEN o.k = 1 THEN c.certificate::VARCHAR ELSE o.p_certificate END AS before_certificate,
           CASE WHEN o.k = 1 THEN c.runtime_minutes::VARCHAR ELSE o.p_runtime_minutes END AS before_runtime_minutes,
           CASE WHEN o.k = 1 THEN c.rating::VARCHAR ELSE o.p_rating END AS before_rating,
           CASE WHEN o.k = 1 THEN coalesce(c.metascore, 0)::DECIMAL(5,2)::VARCHAR ELSE o.p_metascore END AS before_metascore,
           CASE WHEN o.k = 1 THEN c.description::VARCHAR ELSE o.p_description END AS before_description
    FROM ordered o LEFT JOIN film_catalog c ON o.movie_id = c.movie_id
)
SELECT movie_id, load_date, 'title' AS column_name, before_title AS old_value, title::VARCHAR AS new_value
FROM with_before WHERE has_before AND before_title IS DISTINCT FROM title::VARCHAR
UNION ALL
SELECT movie_id, load_date, 'year' AS column_name, before_year AS old_value, year::VARCHAR AS new_value
FROM with_before WHERE has_before AND before_year IS DISTINCT FROM year::VARCHAR
UNION ALL
SELECT movie_id, load_date, 'certificate' AS column_name, before_certificate AS old_value, certificate::VARCHAR AS new_value
FROM with_before WHERE has_before AND before_certificate IS DISTINCT FROM certificate::VARCHAR
UNION ALL
SELECT movie_id, load_date, 'runtime_minutes' AS column_name, before_runtime_minutes AS old_value, runtime_minutes::VARCHAR AS new_value
FROM with_before WHERE has_before AND before_runtime_minutes IS DISTINCT FROM runtime_minutes::VARCHAR
UNION ALL
SELECT movie_id, load_date, 'rating' AS column_name, before_rating AS old_value, rating::VARCHAR AS new_value
FROM with_before WHERE has_before AND before_rating IS DISTINCT FROM rating::VARCHAR
UNION ALL
SELECT movie_id, load_date, 'metascore' AS column_name, before_metascore AS old_value, metascore::VARCHAR AS new_value
FROM with_before WHERE has_before AND before_metascore IS DISTINCT FROM metascore::VARCHAR
UNION ALL
SELECT movie_id, load_date, 'description' AS column_name, before_description AS old_value, description::VARCHAR AS new_value
FROM with_before WHERE has_before AND before_description IS DISTINCT FROM description::VARCHAR
