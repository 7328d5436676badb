SELECT record_id, coalesce(ids.as_int, 0) AS id,
    coalesce(decode(unhex(regexp_replace(
        hex(label_bytes),
        '([0-7].|(?:C[2-9A-F]|D.|E0[AB].|E[1-9A-CEF][89AB].|ED[89].'
            || '|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].)[89AB].)|..',
        '\1', 'g'
    ))), '') AS label,
    coalesce(scores.as_float, 0) AS score,
    coalesce(sightings.as_time, TIMESTAMP '1970-01-01') AS seen,
    coalesce(loggings.as_time, TIMESTAMP '1970-01-01') AS logged, '' AS active
FROM raw_readings
LEFT JOIN readings_of_text ids ON ids.text = id_text
LEFT JOIN readings_of_text scores ON scores.text = score_text
LEFT JOIN readings_of_text sightings ON sightings.text = seen_text
LEFT JOIN readings_of_text loggings ON loggings.text = logged_text
