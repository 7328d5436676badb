WITH staff AS (
    SELECT file_name, line_no, nullif(fields[1], '') AS id, nullif(fields[2], '') AS name,
        nullif(fields[3], '') AS job
    FROM data_lines WHERE feed = 'staff' AND len(fields) = 3
)
SELECT file_name, line_no, id, s.name, CASE WHEN entry_id IS NULL THEN s.job ELSE p.job END AS job,
    email, entry_id IS NOT NULL AS matched
FROM staff s LEFT JOIN first_entries p ON s.name IS NOT DISTINCT FROM p.name
