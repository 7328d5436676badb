WITH headers AS (
    SELECT table_name, first(fields ORDER BY exported_at, file_name) AS names
    FROM split_lines ANTI JOIN registered USING (table_name)
    WHERE feed = 'landing' AND line_no = 1
    GROUP BY table_name
),
drafted AS (
    SELECT table_name, len(names) AS width, generate_subscripts(names, 1) AS place,
        unnest(names) AS column_name
    FROM headers
),
filled AS (SELECT * FROM landed_texts JOIN readings_of_text USING (text) WHERE text <> '')
SELECT table_name, place::INTEGER AS column_no, column_name,
    CASE count(text) WHEN 0 THEN 'STRING' WHEN count(as_int) THEN 'INTEGER'
        WHEN count(as_float) THEN 'FLOAT' WHEN count(as_time) THEN 'TIMESTAMP'
        ELSE 'STRING' END AS proposed_type,
    count(text) AS filled_values
FROM drafted LEFT JOIN filled USING (table_name, width, place)
GROUP BY ALL
