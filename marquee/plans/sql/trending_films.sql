WITH daily AS (
    SELECT movie_id, load_date, max(votes)::BIGINT AS votes FROM film_feed WHERE votes > 0 GROUP BY ALL),
gains AS (
    SELECT movie_id, date_trunc('week', load_date)::DATE AS week_start,
           greatest(votes - max(votes) OVER (
               PARTITION BY movie_id ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS gain,
           row_number() OVER (PARTITION BY movie_id ORDER BY load_date) AS day_no
    FROM daily),
weekly AS (
    SELECT week_start, movie_id, sum(gain)::BIGINT AS votes_gained
    FROM gains WHERE day_no > 1 GROUP BY ALL HAVING sum(gain) > 0),
titles AS (
    SELECT movie_id, title FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1)
SELECT week_start, place::INTEGER AS rank, movie_id, title, votes_gained
FROM (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY votes_gained DESC, movie_id) AS place FROM weekly)
JOIN titles USING (movie_id)
WHERE place <= 10
