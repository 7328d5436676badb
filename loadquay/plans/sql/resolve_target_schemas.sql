WITH reached AS (SELECT * FROM registered SEMI JOIN listed USING (table_name)),
declared AS (
    SELECT table_name, generate_subscripts(names, 1) AS place, unnest(names) AS column_name,
        unnest(kinds) AS declared_type, 'Field ' || unnest(names) AS description
    FROM reached
    UNION ALL
    SELECT table_name, len(names) + 1, '_RAWTIMESTAMP', 'TIMESTAMP', 'Injected timestamp'
    FROM reached
)
SELECT table_name, place::INTEGER AS column_no, column_name, declared_type,
    CASE declared_type WHEN 'INTEGER' THEN 'bigint' WHEN 'FLOAT' THEN 'double'
        WHEN 'TIMESTAMP' THEN 'timestamp' WHEN 'DATETIME' THEN 'timestamp_ntz'
        ELSE 'string' END AS stored_type,
    description
FROM declared
