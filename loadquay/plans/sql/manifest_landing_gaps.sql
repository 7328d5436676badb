WITH files AS (
    SELECT file_name, count(run_id) AS run_count, count(line_no) AS line_count
    FROM (SELECT * FROM listed UNION ALL BY NAME SELECT * FROM landing_lines)
    GROUP BY file_name
)
SELECT file_name,
    CASE WHEN line_count = 0 THEN 'missing' WHEN run_count = 0 THEN 'unlisted'
        ELSE 'relisted' END AS problem,
    run_count, line_count
FROM files WHERE line_count = 0 OR run_count <> 1
