-- Every feed line delivered for 2026-10-15.
SELECT load_date, source_file, line_no, received_at, movie_id, title, year, certificate, runtime_minutes, genre,
       rating, metascore, description, director, stars, votes, gross_millions
FROM film_feed
WHERE load_date = DATE '2026-10-15'
