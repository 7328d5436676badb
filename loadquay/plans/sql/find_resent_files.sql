WITH files AS (
    SELECT file_name, min(arrived_at) AS arrived_at,
        list(line ORDER BY line_no) FILTER (line_no <> 1) AS content
    FROM landing_lines GROUP BY file_name
)
SELECT file_name,
    first(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name) AS original_file,
    len(content) AS data_lines
FROM files WHERE content IS NOT NULL
QUALIFY file_name <> original_file
