-- The stored film history as of 2025-06-01: the version whose [valid_from, valid_to) holds that time.
SELECT movie_id, title, year, certificate, runtime_minutes, rating, metascore, valid_from, valid_to
FROM film_versions
WHERE valid_from <= TIMESTAMP '2025-06-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2025-06-01 00:00:00' < valid_to)
