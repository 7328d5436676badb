SELECT coalesce(as_time::DATE, DATE '1970-01-01') AS seen_day, count(*) AS row_count,
    count(*) FILTER (epoch_us(arrived_at) - epoch_us(exported_at) > 86400000000) AS late_rows
FROM data_lines JOIN readings_of_text ON text = fields[4]
WHERE feed = 'landing' AND table_name = 'readings' AND len(fields) = 4
GROUP BY seen_day
