SELECT file_name, count(*) FILTER (line_no <> 1) AS data_lines, count(*) FILTER (bad) AS bad_lines,
    min(line_no) FILTER (bad) AS first_bad_line_no, NOT bool_or(bad) AS passes
FROM (SELECT *, line_no <> 1 AND len(verbatim) <> 2 AS bad FROM split_lines WHERE feed = 'email')
GROUP BY file_name
