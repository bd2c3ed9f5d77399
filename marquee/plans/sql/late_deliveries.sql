-- Landing files that arrived after their delivery day, with the delay in days.
SELECT source_file, load_date, arrived_at, date_diff('day', load_date, arrived_at::DATE)::INTEGER AS days_late
FROM landing_files
WHERE arrived_at IS NOT NULL AND arrived_at::DATE > load_date
