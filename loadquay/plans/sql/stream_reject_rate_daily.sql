SELECT table_name, make_timestamp(epoch_us(exported_at))::DATE AS export_day,
    count(*) AS data_lines, count(*) FILTER (len(fields) <> len(names)) AS malformed_lines,
    malformed_lines / data_lines AS reject_rate
FROM landed GROUP BY table_name, export_day
