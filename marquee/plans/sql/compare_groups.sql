-- The 1990s, 2000s and 2010s side by side on each standard measure.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id ORDER BY load_date DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
        FROM film_feed)
    WHERE rn = 1
),
star AS (SELECT * FROM current WHERE director IS NOT NULL)
SELECT 'total_movies' AS measure, (SELECT count(*)::DECIMAL(20,2) FROM star WHERE year // 10 * 10 = 1990) AS d1990, (SELECT count(*)::DECIMAL(20,2) FROM star WHERE year // 10 * 10 = 2000) AS d2000, (SELECT count(*)::DECIMAL(20,2) FROM star WHERE year // 10 * 10 = 2010) AS d2010
UNION ALL
SELECT 'avg_rating' AS measure, (SELECT ((sign(sum(rating)) * ((2 * abs(CAST(sum(rating) * 100 AS HUGEINT)) + count(rating)) // (2 * count(rating))))::DECIMAL(38,0) * 0.01)::DECIMAL(20,2) FROM star WHERE year // 10 * 10 = 1990) AS d1990, (SELECT ((sign(sum(rating)) * ((2 * abs(CAST(sum(rating) * 100 AS HUGEINT)) + count(rating)) // (2 * count(rating))))::DECIMAL(38,0) * 0.01)::DECIMAL(20,2) FROM star WHERE year // 10 * 10 = 2000) AS d2000, (SELECT ((sign(sum(rating)) * ((2 * abs(CAST(sum(rating) * 100 AS HUGEINT)) + count(rating)) // (2 * count(rating))))::DECIMAL(38,0) * 0.01)::DECIMAL(20,2) FROM star WHERE year // 10 * 10 = 2010) AS d2010
UNION ALL
SELECT 'avg_metascore' AS measure, (SELECT ((sign(sum(coalesce(metascore, 0))) * ((2 * abs(CAST(sum(coalesce(metascore, 0)) * 100 AS HUGEINT)) + count(coalesce(metascore, 0))) // (2 * count(coalesce(metascore, 0)))))::DECIMAL(38,0) * 0.01)::DECIMAL(20,2) FROM star WHERE year // 10 * 10 = 1990) AS d1990, (SELECT ((sign(sum(coalesce(metascore, 0))) * ((2 * abs(CAST(sum(coalesce(metascore, 0)) * 100 AS HUGEINT)) + count(coalesce(metascore, 0))) // (2 * count(coalesce(metascore, 0)))))::DECIMAL(38,0) * 0.01)::DECIMAL(20,2) FROM star WHERE year // 10 * 10 = 2000) AS d2000, (SELECT ((sign(sum(coalesce(metascore, 0))) * ((2 * abs(CAST(sum(coalesce(metascore, 0)) * 100 AS HUGEINT)) + count(coalesce(metascore, 0))) // (2 * count(coalesce(metascore, 0)))))::DECIMAL(38,0) * 0.01)::DECIMAL(20,2) FROM star WHERE year // 10 * 10 = 2010) AS d2010
UNION ALL
SELECT 'total_votes' AS measure, (SELECT coalesce(sum(votes), 0)::DECIMAL(20,2) FROM star WHERE year // 10 * 10 = 1990) AS d1990, (SELECT coalesce(sum(votes), 0)::DECIMAL(20,2) FROM star WHERE year // 10 * 10 = 2000) AS d2000, (SELECT coalesce(sum(votes), 0)::DECIMAL(20,2) FROM star WHERE year // 10 * 10 = 2010) AS d2010
UNION ALL
SELECT 'total_gross_millions' AS measure, (SELECT coalesce(sum(coalesce(gross_millions, 0)), 0)::DECIMAL(20,2) FROM star WHERE year // 10 * 10 = 1990) AS d1990, (SELECT coalesce(sum(coalesce(gross_millions, 0)), 0)::DECIMAL(20,2) FROM star WHERE year // 10 * 10 = 2000) AS d2000, (SELECT coalesce(sum(coalesce(gross_millions, 0)), 0)::DECIMAL(20,2) FROM star WHERE year // 10 * 10 = 2010) AS d2010
