WITH delays AS (
    SELECT table_name, file_name, make_timestamp(epoch_us(exported_at))::DATE AS export_day,
        (epoch_us(arrived_at) - epoch_us(exported_at)) / 1000000 AS delay
    FROM split_lines WHERE feed = 'landing'
)
SELECT table_name, export_day, count(DISTINCT file_name) AS file_count,
    count(DISTINCT file_name) FILTER (delay > 86400) AS late_files, count(*) AS line_count,
    count(*) FILTER (delay > 86400) AS late_lines, floor(max(delay))::BIGINT AS max_delay_seconds
FROM delays GROUP BY ALL
