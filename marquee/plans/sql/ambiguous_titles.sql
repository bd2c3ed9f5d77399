-- Pairs of films that carried the same title and release year at the same time.
SELECT a.movie_id AS movie_id_a, b.movie_id AS movie_id_b, title, year,
       min(greatest(a.valid_from, b.valid_from)) AS shared_from,
       nullif(max(least(coalesce(a.valid_to, 'infinity'), coalesce(b.valid_to, 'infinity'))), 'infinity') AS shared_until
FROM film_versions a JOIN film_versions b USING (title, year)
WHERE a.movie_id < b.movie_id
  AND (a.valid_to IS NULL OR a.valid_to > a.valid_from) AND (b.valid_to IS NULL OR b.valid_to > b.valid_from)
  AND (a.valid_to IS NULL OR b.valid_from < a.valid_to) AND (b.valid_to IS NULL OR a.valid_from < b.valid_to)
GROUP BY ALL
