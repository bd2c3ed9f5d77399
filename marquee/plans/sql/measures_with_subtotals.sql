-- Standard film measures for every subset of decade, certificate and genre.
WITH star AS (
    SELECT *, year - year % 10 AS decade FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1 AND director IS NOT NULL
),
genres AS (SELECT DISTINCT movie_id, unnest(string_split(genre, ', ')) AS genre_name FROM star WHERE genre IS NOT NULL),
rows AS (
    SELECT '' AS part, NULL AS genre_name, s.* FROM star s
    UNION ALL SELECT 'genre', g.genre_name, s.* FROM genres g JOIN star s USING (movie_id)
),
sums AS (
    SELECT part, genre_name, decade, certificate, grouping(decade) AS no_decade, grouping(certificate) AS no_certificate,
           count(*) AS n, sum(rating) AS r, count(rating) AS nr, sum(coalesce(metascore, 0)) AS m, sum(votes) AS v,
           sum(coalesce(gross_millions, 0)) AS g
    FROM rows GROUP BY GROUPING SETS ((part, genre_name), (part, genre_name, decade), (part, genre_name, certificate), (part, genre_name, decade, certificate))
)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN no_decade = 0 THEN 'decade' END, CASE WHEN no_certificate = 0 THEN 'certificate' END, nullif(part, '')), ''), 'total') AS grouped_by,
       decade, certificate, genre_name, n AS total_movies,
       (sign(r) * ((2 * abs(CAST(r * 100 AS HUGEINT)) + nr) // (2 * nr)))::DECIMAL(20,0) * 0.01::DECIMAL(10,2) AS avg_rating,
       (sign(m) * ((2 * abs(CAST(m * 100 AS HUGEINT)) + n) // (2 * n)))::DECIMAL(20,0) * 0.01::DECIMAL(10,2) AS avg_metascore,
       v::BIGINT AS total_votes, g::DECIMAL(20,2) AS total_gross_millions
FROM sums
