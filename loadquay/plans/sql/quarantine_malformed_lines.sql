SELECT file_name, line_no, table_name, len(names)::INTEGER AS expected_fields,
    len(fields)::INTEGER AS found_fields, line
FROM landed WHERE len(fields) <> len(names)
