-- Films whose title contains 'an', with a cast token containing 'ra' and a genre token containing 'dr'.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL)
SELECT movie_id, title
FROM star
WHERE contains(lower(title), 'an')
  AND len(list_filter(string_split(stars, ', '), lambda t: contains(lower(t), 'ra'))) > 0
  AND len(list_filter(string_split(genre, ', '), lambda t: contains(lower(t), 'dr'))) > 0
