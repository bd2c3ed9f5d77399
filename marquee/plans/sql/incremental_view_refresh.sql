-- Groups of the four views that the last delivery day changed: both states computed in full and compared.
WITH states AS (
    SELECT s.later, f.* FROM (VALUES (false), (true)) s(later) JOIN film_feed f
      ON s.later OR f.load_date < (SELECT max(load_date) FROM film_feed)
    QUALIFY row_number() OVER (PARTITION BY s.later, movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) = 1
),
star AS (SELECT * FROM states WHERE director IS NOT NULL),
grouped AS (
    SELECT later, 'director' AS view_name, director AS group_name, movie_id FROM star
    UNION ALL SELECT later, 'year', year::VARCHAR, movie_id FROM star
    UNION ALL SELECT later, 'decade', (year - year % 10)::VARCHAR, movie_id FROM star
    UNION ALL SELECT DISTINCT later, 'genre', unnest(string_split(genre, ', ')), movie_id FROM star
),
measured AS (
    SELECT later, view_name, group_name, count(*) AS total_movies,
           (sign(sum(rating)) * ((2 * abs(CAST(sum(rating) * 100 AS HUGEINT)) + count(rating)) // (2 * count(rating))))::DECIMAL(20,0) * 0.01::DECIMAL(10,2) AS avg_rating,
           (sign(sum(coalesce(metascore, 0))) * ((2 * abs(CAST(sum(coalesce(metascore, 0)) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))))::DECIMAL(20,0) * 0.01::DECIMAL(10,2) AS avg_metascore,
           sum(votes)::BIGINT AS total_votes,
           sum(coalesce(gross_millions, 0))::DECIMAL(20,2) AS total_gross_millions
    FROM grouped JOIN star USING (later, movie_id) GROUP BY ALL
),
before AS (SELECT * FROM measured WHERE NOT later),
after AS (SELECT * FROM measured WHERE later)
SELECT coalesce(a.view_name, b.view_name) AS view_name, coalesce(a.group_name, b.group_name) AS group_name,
       CASE WHEN b.view_name IS NULL THEN 'added' WHEN a.view_name IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.total_movies, a.avg_rating, a.avg_metascore, a.total_votes, a.total_gross_millions
FROM after a FULL JOIN before b ON a.view_name = b.view_name AND a.group_name IS NOT DISTINCT FROM b.group_name
WHERE (a.total_movies, a.avg_rating, a.avg_metascore, a.total_votes, a.total_gross_millions)
      IS DISTINCT FROM (b.total_movies, b.avg_rating, b.avg_metascore, b.total_votes, b.total_gross_millions)
