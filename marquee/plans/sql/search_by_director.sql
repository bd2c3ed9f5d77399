WITH star AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1 AND director IS NOT NULL)
SELECT movie_id, title, year, director AS director_name
FROM star
WHERE contains(lower(director), 'mar')
