SELECT record_id, column_name, kind AS declared_type, text AS raw_value,
    CASE WHEN kind = 'BOOLEAN' THEN 'unknown_type' ELSE 'invalid' END AS reason
FROM raw_texts JOIN readings_of_text USING (text)
WHERE text <> '' AND CASE kind WHEN 'BOOLEAN' THEN true WHEN 'INTEGER' THEN as_int IS NULL
    WHEN 'FLOAT' THEN as_float IS NULL ELSE as_time IS NULL END
