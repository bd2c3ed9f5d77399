-- Films delivered on more than one line on the same day.
SELECT load_date, movie_id, count(*)::BIGINT AS row_count,
       count(DISTINCT (movie_id, title, year, certificate, runtime_minutes, genre, rating, metascore,
                       description, director, stars, votes, gross_millions))::BIGINT AS distinct_versions
FROM film_feed
GROUP BY load_date, movie_id
HAVING count(*) > 1
