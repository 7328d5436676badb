SELECT run_id, count(*) AS file_count,
    count(*) FILTER (names IS NULL) AS unregistered_files,
    count(*) FILTER (file_name NOT IN (SELECT file_name FROM landing_lines)) AS missing_files,
    min(table_name) FILTER (names IS NULL) AS blocking_table,
    CASE WHEN bool_or(names IS NULL) THEN 'abort' ELSE 'ready' END AS status
FROM listed LEFT JOIN registered USING (table_name)
GROUP BY run_id
