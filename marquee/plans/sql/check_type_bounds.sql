-- Current films whose text exceeds a warehouse column limit.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
)
SELECT movie_id, 'movie_id' AS column_name, length(movie_id)::INTEGER AS value_length FROM current WHERE length(movie_id) > 20
UNION ALL
SELECT movie_id, 'title' AS column_name, length(title)::INTEGER AS value_length FROM current WHERE length(title) > 500
UNION ALL
SELECT movie_id, 'certificate' AS column_name, length(certificate)::INTEGER AS value_length FROM current WHERE length(certificate) > 10
UNION ALL
SELECT movie_id, 'director' AS column_name, length(director)::INTEGER AS value_length FROM current WHERE length(director) > 200
UNION ALL
SELECT movie_id, 'genre', list_max(list_transform(string_split(genre, ', '), lambda t: length(t)))::INTEGER FROM current
WHERE list_max(list_transform(string_split(genre, ', '), lambda t: length(t))) > 50
UNION ALL
SELECT movie_id, 'stars', list_max(list_transform(string_split(stars, ', '), lambda t: length(t)))::INTEGER FROM current
WHERE list_max(list_transform(string_split(stars, ', '), lambda t: length(t))) > 200
