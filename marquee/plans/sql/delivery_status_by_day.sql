-- Files expected, on time, late and missing, and distinct lines found, per delivery day.
WITH per_file AS (
    SELECT source_file, count(DISTINCT line_no) AS lines FROM film_feed GROUP BY source_file
)
SELECT l.load_date, count(*)::BIGINT AS files_expected,
       count(*) FILTER (WHERE l.arrived_at::DATE = l.load_date)::BIGINT AS on_time,
       count(*) FILTER (WHERE l.arrived_at::DATE > l.load_date)::BIGINT AS late,
       count(*) FILTER (WHERE l.arrived_at IS NULL)::BIGINT AS missing,
       coalesce(sum(p.lines), 0)::BIGINT AS lines_found
FROM landing_files l LEFT JOIN per_file p ON l.source_file = p.source_file
GROUP BY l.load_date
ORDER BY l.load_date
