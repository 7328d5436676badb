SELECT name, job, count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
        ELSE 'recounted' END AS change_kind
FROM (
    SELECT name, job, true AS is_old FROM people
    UNION ALL SELECT name, value, false FROM feed_records WHERE feed = 'job'
)
GROUP BY name, job
HAVING old_rows <> new_rows
