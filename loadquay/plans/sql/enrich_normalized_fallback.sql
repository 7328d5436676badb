WITH forms AS (
    SELECT name,
        nullif(trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\xA0]+', ' ', 'g'), ' '), '')
            AS form
    FROM (SELECT name FROM people UNION SELECT name FROM feed_records WHERE feed = 'email')
),
by_form AS (
    SELECT form, first(job ORDER BY loaded_at, entry_id) AS job
    FROM people JOIN forms USING (name) GROUP BY form
)
SELECT file_name, line_no, name, value AS email,
    CASE WHEN entry_id IS NULL THEN by_form.job ELSE first_entries.job END AS job,
    CASE WHEN entry_id IS NOT NULL THEN 'exact' WHEN by_form.form IS NOT NULL THEN 'normalized'
        ELSE 'none' END AS match_kind
FROM feed_records
JOIN forms USING (name) LEFT JOIN first_entries USING (name) LEFT JOIN by_form USING (form)
WHERE feed = 'email'
