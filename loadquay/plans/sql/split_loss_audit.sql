SELECT file_name, line_no, CASE WHEN len(fields) = 2 THEN 'altered' ELSE 'malformed' END AS finding,
    plain[1] AS plain_name, plain[2] AS plain_job,
    CASE WHEN len(fields) = 2 THEN fields[1] END AS csv_name,
    CASE WHEN len(fields) = 2 THEN fields[2] END AS csv_job
FROM data_lines
WHERE feed = 'job'
    AND (len(fields) <> 2 OR fields[1] <> plain[1] OR fields[2] IS DISTINCT FROM plain[2])
