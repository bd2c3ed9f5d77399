-- Films per genre and decade.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL),
genres AS (SELECT DISTINCT movie_id, unnest(string_split(genre, ', ')) AS genre_name FROM star WHERE genre IS NOT NULL)
SELECT g.genre_name, (s.year // 10 * 10)::INTEGER AS decade, count(*)::BIGINT AS films
FROM genres g JOIN star s USING (movie_id)
GROUP BY ALL
