SELECT file_name, line_no, verbatim[1] AS first_field FROM split_lines WHERE feed = 'email'
