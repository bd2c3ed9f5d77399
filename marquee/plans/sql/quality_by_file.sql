-- Lines breaking a quality rule per landing file.
SELECT source_file, max(load_date) AS load_date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE title IS NULL OR year IS NULL OR rating IS NULL OR director IS NULL OR genre IS NULL OR stars IS NULL OR year NOT BETWEEN 1900 AND 2024 OR rating NOT BETWEEN 0 AND 10 OR runtime_minutes <= 0 OR votes < 0 OR gross_millions < 0)::BIGINT AS bad_rows,
       (count(*) FILTER (WHERE title IS NULL OR year IS NULL OR rating IS NULL OR director IS NULL OR genre IS NULL OR stars IS NULL OR year NOT BETWEEN 1900 AND 2024 OR rating NOT BETWEEN 0 AND 10 OR runtime_minutes <= 0 OR votes < 0 OR gross_millions < 0))::DOUBLE / count(*) AS bad_share
FROM film_feed
GROUP BY source_file
