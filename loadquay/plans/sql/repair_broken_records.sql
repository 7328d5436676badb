WITH pairs AS (
    SELECT a.file_name, a.line_no, a.table_name, len(a.names) AS width,
        a.line || chr(10) || b.line AS record_text,
        regexp_extract_all(',' || a.line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS head,
        regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS whole
    FROM landed a JOIN landed b ON a.file_name = b.file_name AND a.line_no + 1 = b.line_no
    WHERE len(b.fields) <> len(b.names)
)
SELECT file_name, line_no, table_name, record_text
FROM pairs
WHERE regexp_full_match(head[-1], '"([^"]|"")*')
    AND NOT regexp_full_match(whole[-1], '"([^"]|"")*')
    AND len(whole) = width
