-- Standard film measures and mean runtime per genre, most films first.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL),
genres AS (SELECT DISTINCT movie_id, unnest(string_split(genre, ', ')) AS genre_name FROM star WHERE genre IS NOT NULL)
SELECT g.genre_name,
       count(*) AS total_movies,
       (sign(sum(rating)) * ((2 * abs(CAST(sum(rating) * 100 AS HUGEINT)) + count(rating)) // (2 * count(rating))))::DECIMAL(20,0) * 0.01::DECIMAL(10,2) AS avg_rating,
       (sign(sum(coalesce(metascore, 0))) * ((2 * abs(CAST(sum(coalesce(metascore, 0)) * 100 AS HUGEINT)) + count(coalesce(metascore, 0))) // (2 * count(coalesce(metascore, 0)))))::DECIMAL(20,0) * 0.01::DECIMAL(10,2) AS avg_metascore,
       sum(votes)::BIGINT AS total_votes,
       sum(coalesce(gross_millions, 0))::DECIMAL(20,2) AS total_gross_millions,
       (sign(sum(runtime_minutes)) * ((2 * abs(sum(runtime_minutes)::HUGEINT) + count(runtime_minutes))
           // (2 * count(runtime_minutes))))::DECIMAL(10,0) AS avg_runtime_minutes
FROM genres g JOIN star s ON g.movie_id = s.movie_id
GROUP BY g.genre_name
ORDER BY total_movies DESC, genre_name
