SELECT name, left_rows AS email_records, count(DISTINCT [job]) AS distinct_jobs,
    first(job ORDER BY loaded_at, entry_id) AS first_job,
    last(job ORDER BY loaded_at, entry_id) AS last_job
FROM people JOIN name_rows USING (name)
WHERE left_rows > 0
GROUP BY name, left_rows
HAVING distinct_jobs > 1
