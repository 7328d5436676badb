SELECT name, count(*) FILTER (is_email) AS email_records,
    count(*) FILTER (NOT is_email) AS job_records
FROM (
    SELECT verbatim[1] AS name, true AS is_email FROM data_lines WHERE feed = 'email'
    UNION ALL SELECT name, false FROM people
)
GROUP BY name
