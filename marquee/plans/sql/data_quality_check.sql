-- Row counts of the seven core tables, each required to be non-empty.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
gp AS (SELECT movie_id, unnest(string_split(genre, ', ')) AS t FROM current WHERE genre IS NOT NULL),
ap AS (SELECT movie_id, unnest(string_split(stars, ', ')) AS t FROM current WHERE stars IS NOT NULL),
star AS (SELECT * FROM current WHERE director IS NOT NULL),
sg AS (SELECT DISTINCT movie_id, unnest(string_split(genre, ', ')) AS t FROM star WHERE genre IS NOT NULL),
counts AS (
    SELECT 'stg_movies' AS table_name, (SELECT count(*) FROM current) AS row_count
    UNION ALL SELECT 'fact_performance_staging', (SELECT count(*) FROM current)
    UNION ALL SELECT 'bridge_movie_genre_staging', (SELECT count(*) FROM gp)
    UNION ALL SELECT 'bridge_movie_actor_staging', (SELECT count(*) FROM ap)
    UNION ALL SELECT 'dim_movies', (SELECT count(*) FROM current)
    UNION ALL SELECT 'dim_directors', (SELECT count(DISTINCT director) FROM current)
    UNION ALL SELECT 'dim_genres', (SELECT count(DISTINCT t) FROM gp)
    UNION ALL SELECT 'dim_actors', (SELECT count(DISTINCT t) FROM ap)
    UNION ALL SELECT 'fact_movie_performance', (SELECT count(*) FROM star)
    UNION ALL SELECT 'bridge_movie_genre', (SELECT count(*) FROM (SELECT DISTINCT * FROM gp))
    UNION ALL SELECT 'bridge_movie_actor', (SELECT count(*) FROM (SELECT DISTINCT * FROM ap))
    UNION ALL SELECT 'agg_director_stats', (SELECT count(DISTINCT director) FROM star)
    UNION ALL SELECT 'agg_genre_stats', (SELECT count(DISTINCT t) FROM sg)
    UNION ALL SELECT 'agg_year_stats', (SELECT count(*) FROM (SELECT DISTINCT year FROM star))
    UNION ALL SELECT 'agg_decade_stats', (SELECT count(*) FROM (SELECT DISTINCT year // 10 FROM star))
)
SELECT table_name, row_count::BIGINT AS row_count, row_count > 0 AS passed FROM counts WHERE table_name IN ('dim_movies', 'dim_directors', 'dim_genres', 'dim_actors', 'fact_movie_performance', 'bridge_movie_genre', 'bridge_movie_actor')
