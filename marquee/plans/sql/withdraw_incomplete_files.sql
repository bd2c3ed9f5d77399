-- Films whose current line lies in an incomplete landing file, and what they fall back to.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM film_feed),
bad AS (
    SELECT source_file FROM lines JOIN landing_files USING (source_file)
    GROUP BY source_file, expected_rows HAVING count(*) < expected_rows
),
placed AS (
    SELECT *, source_file IN (FROM bad) AS is_bad,
           row_number() OVER (PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS place
    FROM lines
),
sound AS (SELECT * FROM placed WHERE NOT is_bad QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY place) = 1)
SELECT p.movie_id, p.source_file AS withdrawn_file,
       CASE WHEN s.movie_id IS NOT NULL THEN 'earlier_line' WHEN c.movie_id IS NOT NULL THEN 'stored' ELSE 'removed' END AS outcome,
       s.source_file, s.line_no,
       CASE WHEN s.movie_id IS NOT NULL THEN s.title ELSE c.title END AS title,
       CASE WHEN s.movie_id IS NOT NULL THEN s.year ELSE c.year END AS year,
       CASE WHEN s.movie_id IS NOT NULL THEN s.rating ELSE c.rating END AS rating
FROM placed p LEFT JOIN sound s USING (movie_id) LEFT JOIN film_catalog c ON c.movie_id = p.movie_id
WHERE p.place = 1 AND p.is_bad
