SELECT DISTINCT entry_id, name, job, email, loaded_at FROM people
