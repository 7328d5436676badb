SELECT file_name, line_no, name, e.email, job, entry_id IS NOT NULL AS matched
FROM plain_emails e LEFT JOIN first_entries USING (name)
