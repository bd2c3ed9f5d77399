-- The two directors, and the two genres, with the most films, side by side on each standard measure.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
members AS (
    SELECT 'director' AS kind, director AS name, * EXCLUDE (director) FROM current WHERE director IS NOT NULL
    UNION ALL BY NAME
    SELECT 'genre' AS kind, unnest(list_distinct(string_split(genre, ', '))) AS name, * EXCLUDE (director) FROM current WHERE director IS NOT NULL
),
stats AS (
    SELECT kind, name, row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, name) AS place,
           count(*)::DECIMAL(20,2) AS total_movies,
           ((sign(sum(rating)) * ((2 * abs(CAST(sum(rating) * 100 AS HUGEINT)) + count(rating)) // (2 * count(rating))))::DECIMAL(38,0) * 0.01)::DECIMAL(20,2) AS avg_rating,
           ((sign(sum(coalesce(metascore, 0))) * ((2 * abs(CAST(sum(coalesce(metascore, 0)) * 100 AS HUGEINT)) + count(coalesce(metascore, 0))) // (2 * count(coalesce(metascore, 0)))))::DECIMAL(38,0) * 0.01)::DECIMAL(20,2) AS avg_metascore,
           coalesce(sum(votes), 0)::DECIMAL(20,2) AS total_votes,
           sum(coalesce(gross_millions, 0))::DECIMAL(20,2) AS total_gross_millions
    FROM members GROUP BY kind, name
),
long AS (
    SELECT * FROM stats UNPIVOT INCLUDE NULLS (value FOR measure IN (total_movies, avg_rating, avg_metascore, total_votes, total_gross_millions))
)
SELECT kind, measure, max(name) FILTER (WHERE place = 1) AS name_a, max(value) FILTER (WHERE place = 1) AS value_a,
       max(name) FILTER (WHERE place = 2) AS name_b, max(value) FILTER (WHERE place = 2) AS value_b
FROM long WHERE place <= 2 GROUP BY kind, measure
