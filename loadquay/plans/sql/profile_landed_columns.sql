SELECT table_name, column_name, count(DISTINCT nullif(text, '')) AS distinct_values,
    max(length(text))::INTEGER AS max_length,
    min(number) FILTER (isfinite(number)) AS min_number,
    max(number) FILTER (isfinite(number)) AS max_number,
    min(valid_time) AS min_time, max(valid_time) AS max_time
FROM (SELECT *, coalesce(valid_int::DOUBLE, valid_float) AS number FROM cells)
GROUP BY ALL
