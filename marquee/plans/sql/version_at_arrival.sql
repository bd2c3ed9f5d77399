-- The film version that the catalogue held when each delivered line arrived.
WITH lines AS (
    SELECT DISTINCT ON (source_file, line_no) source_file, line_no, movie_id, load_date, received_at, title, year, rating, metascore
    FROM film_feed
),
held AS (
    SELECT n.source_file, n.line_no, o.received_at AS since, o.title, o.year, o.rating, o.metascore, 'feed' AS origin,
           row_number() OVER (PARTITION BY n.source_file, n.line_no
                              ORDER BY o.load_date DESC, o.received_at DESC, o.source_file DESC, o.line_no DESC) AS rn
    FROM lines n JOIN lines o ON o.movie_id = n.movie_id AND o.received_at < n.received_at
    UNION ALL
    SELECT n.source_file, n.line_no, v.valid_from, v.title, v.year, v.rating, v.metascore, 'stored',
           row_number() OVER (PARTITION BY n.source_file, n.line_no ORDER BY v.valid_from DESC, v.version_id DESC)
    FROM lines n JOIN film_versions v
      ON v.movie_id = n.movie_id AND v.valid_from <= n.received_at AND (v.valid_to IS NULL OR v.valid_to > n.received_at)
),
best AS (
    SELECT DISTINCT ON (source_file, line_no) * FROM held WHERE rn = 1 ORDER BY source_file, line_no, origin
)
SELECT l.source_file, l.line_no, l.movie_id, coalesce(origin, 'none') AS held_from, since AS held_since,
       b.title AS held_title, b.year AS held_year, b.rating AS held_rating,
       CASE WHEN origin IS NOT NULL THEN coalesce(b.metascore, 0) END AS held_metascore
FROM lines l LEFT JOIN best b USING (source_file, line_no)
