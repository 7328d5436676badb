WITH versions AS (
    SELECT * FROM people
    QUALIFY row_number() OVER (PARTITION BY name, loaded_at ORDER BY entry_id DESC) = 1
)
SELECT file_name, line_no, e.name, value AS email, job, entry_id
FROM (SELECT * FROM feed_records WHERE feed = 'email') e
ASOF LEFT JOIN versions v ON e.name = v.name AND e.exported_at >= v.loaded_at
