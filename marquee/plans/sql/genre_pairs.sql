-- Films listing both genres, per unordered pair.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL),
genres AS (SELECT DISTINCT movie_id, unnest(string_split(genre, ', ')) AS genre_name FROM star WHERE genre IS NOT NULL)
SELECT a.genre_name AS genre_a, b.genre_name AS genre_b, count(*)::BIGINT AS films
FROM genres a JOIN genres b ON a.movie_id = b.movie_id AND a.genre_name < b.genre_name
GROUP BY ALL
