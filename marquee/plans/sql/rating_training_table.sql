-- Each film with the films of its director and cast that were known before its first delivery day.
WITH films AS (
    SELECT movie_id, min(load_date) AS debut,
           arg_max({'rating': rating}, (load_date, received_at, source_file, line_no)).rating AS rating
    FROM film_feed GROUP BY movie_id
),
debuts AS (
    SELECT f.movie_id, debut, director, stars FROM films f JOIN film_feed l ON l.movie_id = f.movie_id AND l.load_date = f.debut
    QUALIFY row_number() OVER (PARTITION BY f.movie_id ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1
),
known AS MATERIALIZED (
    SELECT d.debut, l.movie_id, l.director, l.stars, l.rating
    FROM (SELECT DISTINCT debut FROM films) d JOIN film_feed l ON l.load_date < d.debut
    QUALIFY row_number() OVER (PARTITION BY d.debut, l.movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) = 1
),
directed AS (
    SELECT d.movie_id, count(*) AS films, count(rating) AS rated, sum(rating) AS total
    FROM debuts d JOIN known k ON k.debut = d.debut AND k.director = d.director GROUP BY d.movie_id
),
played AS (SELECT DISTINCT debut, movie_id, rating, unnest(string_split(stars, ', ')) AS name FROM known),
names AS (SELECT DISTINCT debut, movie_id, unnest(string_split(stars, ', ')) AS name FROM debuts),
credited AS (
    SELECT n.movie_id, count(*) AS films, count(rating) AS rated, sum(rating) AS total
    FROM names n JOIN played p ON p.debut = n.debut AND p.name = n.name GROUP BY n.movie_id
)
SELECT f.movie_id, f.debut, coalesce(d.films, 0) AS director_films,
       CASE WHEN d.rated > 0 THEN (sign(d.total) * ((2 * abs(CAST(d.total * 100 AS HUGEINT)) + d.rated) // (2 * d.rated)))::DECIMAL(20,0) * 0.01::DECIMAL(10,2) END AS director_rating,
       coalesce(c.films, 0) AS cast_credits,
       CASE WHEN c.rated > 0 THEN (sign(c.total) * ((2 * abs(CAST(c.total * 100 AS HUGEINT)) + c.rated) // (2 * c.rated)))::DECIMAL(20,0) * 0.01::DECIMAL(10,2) END AS cast_rating,
       f.rating
FROM films f LEFT JOIN directed d USING (movie_id) LEFT JOIN credited c USING (movie_id)
