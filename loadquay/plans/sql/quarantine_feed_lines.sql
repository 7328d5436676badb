SELECT feed, file_name, line_no,
    format('expected {} fields, found {}', width, len(fields)) AS problem, line
FROM (SELECT *, CASE feed WHEN 'staff' THEN 3 ELSE 2 END AS width FROM data_lines)
WHERE feed IN ('email', 'job', 'phone', 'address', 'staff')
    AND len(fields) <> width
