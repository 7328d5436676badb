SELECT name, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
    first(file_name ORDER BY exported_at, file_name, line_no) AS first_file,
    first(line_no ORDER BY exported_at, file_name, line_no) AS first_line_no
FROM plain_emails ANTI JOIN people USING (name)
GROUP BY name
