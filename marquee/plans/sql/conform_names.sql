-- Each exact name with the spelling that stands for all names equal but for case, spaces and composition.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
held AS (
    SELECT DISTINCT movie_id, kind, name,
           trim(regexp_replace(nfc_normalize(name), '[\s\p{Z}\x0B\x1C-\x1F\x{85}]+', ' ', 'g')) AS clean
    FROM (
        SELECT movie_id, 'director' AS kind, director AS name FROM current
        UNION ALL SELECT movie_id, 'actor', unnest(regexp_split_to_array(stars, ', ?')) FROM current
        UNION ALL SELECT movie_id, 'genre', unnest(regexp_split_to_array(genre, ', ?')) FROM current)
    WHERE name IS NOT NULL
),
spellings AS (
    SELECT kind, clean, count(DISTINCT movie_id) AS holders FROM held WHERE clean <> '' GROUP BY ALL
),
canonical AS (
    SELECT *, first_value(clean) OVER (PARTITION BY kind, lower(clean) ORDER BY holders DESC, clean) AS canonical_name FROM spellings
)
SELECT kind, name, canonical_name, count(*) AS films
FROM held JOIN canonical USING (kind, clean)
GROUP BY ALL
