WITH fates AS (
    SELECT file_name, table_name,
        CASE WHEN line_no = 1 THEN NULL WHEN names IS NULL THEN 'unregistered'
            WHEN len(fields) <> len(names) THEN 'malformed' WHEN invalid THEN 'defaulted'
            ELSE 'clean' END AS fate
    FROM split_lines
    LEFT JOIN registered USING (table_name)
    LEFT JOIN (SELECT DISTINCT file_name, line_no, invalid FROM cells WHERE invalid)
        USING (file_name, line_no)
    WHERE feed = 'landing'
)
SELECT file_name, table_name, count(fate) AS data_lines,
    count(*) FILTER (fate = 'clean') AS clean_lines,
    count(*) FILTER (fate = 'defaulted') AS defaulted_lines,
    count(*) FILTER (fate = 'malformed') AS malformed_lines,
    count(*) FILTER (fate = 'unregistered') AS unregistered_lines
FROM fates GROUP BY ALL
