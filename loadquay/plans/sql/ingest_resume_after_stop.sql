WITH well_formed AS (SELECT file_name, line_no FROM landed WHERE len(fields) = len(names))
SELECT run_id, file_name, table_name, count(line_no) AS rows_appended,
    (sum(count(line_no)) OVER (PARTITION BY table_name))::BIGINT AS table_rows
FROM approved LEFT JOIN well_formed USING (file_name)
GROUP BY run_id, file_name, table_name
