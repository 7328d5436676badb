WITH changes AS (
    SELECT name, last(value ORDER BY exported_at, file_name, line_no) AS job
    FROM feed_records WHERE feed = 'job' GROUP BY name
)
SELECT name, coalesce(c.job, p.job) AS job, email,
    CASE WHEN c.job IS NULL THEN 'kept' WHEN entry_id IS NULL THEN 'inserted'
        WHEN c.job = p.job THEN 'unchanged' ELSE 'updated' END AS outcome
FROM (SELECT * FROM last_entries WHERE name IS NOT NULL) p FULL JOIN changes c USING (name)
