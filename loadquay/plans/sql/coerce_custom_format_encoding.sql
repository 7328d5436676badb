SELECT record_id,
    coalesce(array_to_string(
        [chr(('0x' || code)::INTEGER) FOR code IN regexp_extract_all(hex(label_bytes), '..')], ''
    ), '') AS label,
    coalesce(
        CASE WHEN regexp_full_match(seen_text, '\d\d?/\d\d?/\d{4}') AND seen_text NOT LIKE '%0000'
                THEN try_strptime(seen_text, '%m/%d/%Y')
            WHEN regexp_matches(seen_text, '\d$') THEN as_time END,
        TIMESTAMP '1970-01-01'
    ) AS seen
FROM raw_readings LEFT JOIN readings_of_text ON text = seen_text
