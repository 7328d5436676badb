WITH headers AS (
    SELECT file_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals,
        [translate(name, capitals, lower(capitals)) FOR name IN fields] AS found,
        [translate(name, capitals, lower(capitals)) FOR name IN names] AS declared
    FROM split_lines JOIN registered USING (table_name)
    WHERE feed = 'landing' AND line_no = 1
)
SELECT file_name, line_no, table_name,
    [fields[list_position(found, name)] FOR name IN declared] AS field_values
FROM landed JOIN headers USING (file_name)
WHERE list_has_any(found, declared) AND len(fields) = len(found)
