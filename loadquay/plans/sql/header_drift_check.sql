WITH headers AS (
    SELECT file_name, table_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals,
        [translate(name, capitals, lower(capitals)) FOR name IN fields] AS found,
        [translate(name, capitals, lower(capitals)) FOR name IN names] AS declared
    FROM split_lines JOIN registered USING (table_name)
    WHERE feed = 'landing' AND line_no = 1
)
SELECT file_name, table_name,
    CASE WHEN found = declared THEN 'same'
        WHEN list_sort(found) = list_sort(declared) THEN 'reordered'
        WHEN NOT list_has_any(found, declared) THEN 'absent' ELSE 'changed' END AS status,
    len([1 FOR name IN declared IF NOT list_contains(found, name)])::INTEGER AS missing_columns,
    len([1 FOR name IN found IF NOT list_contains(declared, name)])::INTEGER AS extra_fields
FROM headers
