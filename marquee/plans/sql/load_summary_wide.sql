-- Row counts of the seven core tables side by side.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
g AS (SELECT DISTINCT movie_id, unnest(string_split(genre, ', ')) AS t FROM current WHERE genre IS NOT NULL),
a AS (SELECT DISTINCT movie_id, unnest(string_split(stars, ', ')) AS t FROM current WHERE stars IS NOT NULL)
SELECT (SELECT count(*) FROM current) AS movies,
       (SELECT count(DISTINCT director) FROM current) AS directors,
       (SELECT count(DISTINCT t) FROM g) AS genres,
       (SELECT count(DISTINCT t) FROM a) AS actors,
       (SELECT count(*) FROM current WHERE director IS NOT NULL) AS facts,
       (SELECT count(*) FROM g) AS movie_genres,
       (SELECT count(*) FROM a) AS movie_actors
