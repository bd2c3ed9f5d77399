-- Arrival and row count of each expected landing file.
WITH per_file AS (
    SELECT source_file, count(DISTINCT line_no) AS rows_found, count(*) AS n FROM film_feed GROUP BY source_file
)
SELECT l.source_file, l.load_date, l.expected_rows, coalesce(p.rows_found, 0)::BIGINT AS rows_found,
       CASE WHEN coalesce(p.rows_found, 0) > 0 THEN (p.n // p.rows_found) ELSE 0 END::BIGINT AS landed_copies,
       coalesce(l.arrived_at IS NOT NULL AND coalesce(p.rows_found, 0) > 0 AND p.rows_found = l.expected_rows, false) AS passed
FROM landing_files l LEFT JOIN per_file p ON l.source_file = p.source_file
