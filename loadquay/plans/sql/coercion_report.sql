SELECT table_name, column_name, kind AS declared_type, count(*) AS total_values,
    count(*) FILTER (text = '') AS empty_values, count(*) FILTER (invalid) AS invalid_values
FROM cells GROUP BY ALL
