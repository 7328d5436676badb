SELECT name, value AS job, exported_at, file_name, count(*) OVER (PARTITION BY name) AS line_count
FROM feed_records
WHERE feed = 'job'
QUALIFY row_number() OVER (
    PARTITION BY name ORDER BY exported_at DESC, file_name DESC, line_no DESC
) = 1
