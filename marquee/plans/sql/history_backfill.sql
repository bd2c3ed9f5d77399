-- The film history after every delivery day in date order; a day whose values differ opens a version.
WITH batches AS (
    SELECT movie_id, load_date::TIMESTAMP AS valid_from, title, year, certificate, runtime_minutes, rating,
           coalesce(metascore, 0)::DECIMAL(5,2) AS metascore
    FROM film_feed
    QUALIFY row_number() OVER (PARTITION BY movie_id, load_date ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1
),
states AS (
    SELECT *, false AS stored, true AS open, NULL::TIMESTAMP AS old_end FROM batches
    UNION ALL BY NAME
    SELECT movie_id, valid_from, title, year, certificate, runtime_minutes, rating, metascore, true AS stored, is_current AS open, valid_to AS old_end FROM film_versions
),
compared AS (
    SELECT *, row(title, year, certificate, runtime_minutes, rating, coalesce(metascore, 0)) AS now,
           lag(row(title, year, certificate, runtime_minutes, rating, coalesce(metascore, 0))) OVER (PARTITION BY movie_id ORDER BY valid_from) AS before
    FROM states
),
versions AS (SELECT * FROM compared WHERE stored OR before IS NULL OR now IS DISTINCT FROM before)
SELECT movie_id, title, year, certificate, runtime_minutes, rating, metascore, valid_from,
       CASE WHEN open THEN coalesce(lead(valid_from) OVER w, old_end) ELSE old_end END AS valid_to,
       open AND lead(valid_from) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY movie_id ORDER BY valid_from)
