-- Unused certificate codes and unknown film codes.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
used AS (SELECT certificate, count(*) AS films FROM current WHERE certificate IS NOT NULL GROUP BY certificate)
SELECT c.certificate, 'unused' AS problem, 0::BIGINT AS films
FROM certificates c WHERE c.certificate NOT IN (SELECT certificate FROM used)
UNION ALL
SELECT u.certificate, 'unknown', u.films::BIGINT
FROM used u WHERE u.certificate NOT IN (SELECT certificate FROM certificates)
