-- One card per film with its distinct genres and cast, sorted and joined.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL)
SELECT movie_id, title, year, director AS director_name, rating, votes,
       coalesce(gross_millions, 0)::DECIMAL(10,2) AS gross_millions,
       array_to_string(list_sort(list_distinct(string_split(genre, ', '))), ', ') AS genres,
       array_to_string(list_sort(list_distinct(string_split(stars, ', '))), ', ') AS "cast"
FROM star
