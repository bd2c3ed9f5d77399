-- Child rows whose key has no parent.
SELECT 'film_versions.movie_key' AS relationship, v.movie_key::VARCHAR AS child_value, count(*)::BIGINT AS child_rows
FROM film_versions v
WHERE v.movie_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM film_catalog c WHERE c.movie_key = v.movie_key AND c.movie_id = v.movie_id)
GROUP BY v.movie_key
UNION ALL
SELECT 'film_feed.source_file', f.source_file, count(*)::BIGINT
FROM film_feed f
WHERE f.source_file IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM landing_files l WHERE l.source_file = f.source_file)
GROUP BY f.source_file
