WITH fed AS (
    SELECT name,
        last(value ORDER BY place) FILTER (feed = 'email' AND value <> '') AS email,
        last(value ORDER BY place) FILTER (feed = 'phone' AND value <> '') AS phone,
        last(value ORDER BY place) FILTER (feed = 'address' AND value <> '') AS address,
        last(value ORDER BY place) FILTER (feed = 'job' AND value <> '') AS job
    FROM (SELECT *, (exported_at, file_name, line_no) AS place FROM feed_records WHERE name <> '')
    GROUP BY name
),
held AS (
    SELECT name, last(email ORDER BY loaded_at, entry_id) FILTER (email <> '') AS email,
        last(job ORDER BY loaded_at, entry_id) FILTER (job <> '') AS job
    FROM people GROUP BY name
)
SELECT name, coalesce(fed.email, held.email) AS email, phone, address,
    coalesce(fed.job, held.job) AS job
FROM fed LEFT JOIN held USING (name)
