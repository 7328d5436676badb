SELECT first(entry_id ORDER BY loaded_at, entry_id) AS entry_id, name, job, email,
    min(loaded_at) AS loaded_at, count(*) AS copies
FROM people GROUP BY name, job, email
