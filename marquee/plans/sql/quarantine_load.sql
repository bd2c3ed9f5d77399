-- Each film's latest line that passes all rules, with the number of its bad lines that came later.
WITH lines AS (
    SELECT DISTINCT *, coalesce(title IS NULL OR year IS NULL OR rating IS NULL OR director IS NULL OR genre IS NULL OR stars IS NULL
        OR year NOT BETWEEN 1900 AND 2024 OR rating NOT BETWEEN 0 AND 10 OR runtime_minutes <= 0 OR votes < 0 OR gross_millions < 0, false) AS bad
    FROM film_feed
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY load_date, received_at, source_file, line_no) AS place FROM lines
),
good AS (SELECT * FROM placed WHERE NOT bad QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY place DESC) = 1)
SELECT movie_id, source_file, line_no, title, year, certificate, runtime_minutes, genre, rating,
       coalesce(metascore, 0)::DECIMAL(5,2) AS metascore, description, director, stars, votes,
       coalesce(gross_millions, 0)::DECIMAL(10,2) AS gross_millions,
       (SELECT count(*) FROM placed b WHERE b.bad AND b.movie_id = good.movie_id AND b.place > good.place) AS newer_rejected
FROM good
