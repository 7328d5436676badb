SELECT entry_id,
    array_to_string([
        CASE WHEN regexp_matches(text, '[,"\r\n]') THEN '"' || replace(text, '"', '""') || '"'
            ELSE coalesce(text, '') END
        FOR text IN [name, job, email]
    ], ',') AS csv_record
FROM people
