-- Ten related films for each of the five most-voted films, by Jaccard score over features.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL),
seeds AS (SELECT movie_id FROM star WHERE votes IS NOT NULL ORDER BY votes DESC, movie_id LIMIT 5),
feat AS (
    SELECT movie_id, director, stars,
           list_distinct(list_concat(
               list_transform(coalesce(string_split(genre, ', '), []), lambda t: 'g:' || t),
               list_transform(coalesce(string_split(stars, ', '), []), lambda t: 'a:' || t),
               ['d:' || director])) AS f
    FROM star
),
cand AS (
    SELECT DISTINCT a.movie_id AS seed_id, c.movie_id AS related_id
    FROM seeds s
    JOIN feat a ON a.movie_id = s.movie_id
    JOIN feat c ON c.movie_id <> a.movie_id
               AND (c.director = a.director
                    OR len(list_intersect(coalesce(string_split(c.stars, ', '), []),
                                          coalesce(string_split(a.stars, ', '), []))) > 0)
),
scored AS (
    SELECT k.seed_id, k.related_id,
           len(list_intersect(a.f, c.f)) / len(list_distinct(list_concat(a.f, c.f)))::DOUBLE AS score
    FROM cand k JOIN feat a ON a.movie_id = k.seed_id JOIN feat c ON c.movie_id = k.related_id
)
SELECT seed_id, rank::INTEGER AS rank, related_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY seed_id ORDER BY score DESC, related_id) AS rank FROM scored)
WHERE rank <= 10
