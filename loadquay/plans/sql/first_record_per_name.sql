SELECT name, entry_id, job, email, loaded_at FROM first_entries
