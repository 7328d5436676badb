WITH lowered AS (
    SELECT *, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals,
        [translate(name, capitals, lower(capitals)) FOR name IN fields] AS found,
        [translate(name, capitals, lower(capitals)) FOR name IN names] AS declared
    FROM landed
)
SELECT file_name, line_no, table_name, line
FROM lowered
WHERE list_sort([regexp_replace(found[1], '^\x{FEFF}', '')] || found[2:]) = list_sort(declared)
