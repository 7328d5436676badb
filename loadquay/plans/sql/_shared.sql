-- Relations that the statements of all plans may use.
WITH all_lines AS NOT MATERIALIZED (
    SELECT 'landing' AS feed, * FROM landing_lines
    UNION ALL SELECT 'email', * FROM email_lines
    UNION ALL SELECT 'job', * FROM job_lines
    UNION ALL SELECT 'phone', * FROM phone_lines
    UNION ALL SELECT 'address', * FROM address_lines
    UNION ALL SELECT 'staff', * FROM staff_lines
    UNION ALL SELECT 'revised', * FROM revised_lines
    UNION ALL BY NAME SELECT 'daily' AS feed, * FROM daily_lines
),
split_lines AS NOT MATERIALIZED (
    SELECT *,
        split_part(regexp_replace(file_name, '\.[^./]*$', ''), '_', 1) AS table_name,
        string_split(line, ',') AS verbatim,
        string_split(replace(line, '"', ''), ',') AS plain,
        CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END AS content,
        CASE WHEN content = '' THEN [] ELSE list_transform(
            regexp_extract_all(',' || content, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
            lambda raw: CASE WHEN starts_with(raw, '"')
                THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"')
                    || regexp_replace(raw, '^"(?:[^"]|"")*"?', '')
                ELSE raw END
        ) END AS fields
    FROM all_lines
),
data_lines AS NOT MATERIALIZED (SELECT * FROM split_lines WHERE line_no <> 1),
feed_records AS NOT MATERIALIZED (
    SELECT feed, file_name, line_no, exported_at, fields[1] AS name, fields[2] AS value
    FROM data_lines
    WHERE feed IN ('email', 'job', 'phone', 'address') AND len(fields) = 2
),
plain_emails AS (
    SELECT file_name, line_no, exported_at, plain[1] AS name, plain[2] AS email
    FROM data_lines WHERE feed = 'email'
),
first_entries AS (
    SELECT * FROM people
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY loaded_at, entry_id) = 1
),
last_entries AS (
    SELECT * FROM people
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY loaded_at DESC, entry_id DESC) = 1
),
name_rows AS (
    SELECT name, sum(l)::BIGINT AS left_rows, sum(1 - l)::BIGINT AS right_rows
    FROM (SELECT name, 1 AS l FROM plain_emails UNION ALL SELECT name, 0 FROM people)
    GROUP BY name
),
registered AS (
    SELECT table_name, json_keys(entry) AS names, json_extract_string(entry, '$.*') AS kinds
    FROM (
        SELECT table_name, CASE WHEN json_valid(columns_json) THEN columns_json END AS entry
        FROM schema_registry
    )
    WHERE json_type(entry) = 'OBJECT'
        AND list_distinct(json_type(entry, '$.*')) = ['VARCHAR']
        AND list_unique(json_keys(entry)) = len(json_keys(entry))
),
listed AS (
    SELECT DISTINCT run_id, file_name,
        split_part(regexp_replace(file_name, '\.[^./]*$', ''), '_', 1) AS table_name
    FROM file_manifest
),
approved AS (
    SELECT * FROM listed
    WHERE run_id NOT IN (SELECT run_id FROM listed ANTI JOIN registered USING (table_name))
),
landed AS (
    SELECT * FROM data_lines JOIN registered USING (table_name) WHERE feed = 'landing'
),
landed_texts AS (
    SELECT file_name, line_no, table_name, len(fields) AS width,
        generate_subscripts(fields, 1) AS place, unnest(fields) AS text
    FROM data_lines WHERE feed = 'landing'
),
raw_texts AS (
    SELECT record_id,
        unnest(['id_text', 'score_text', 'seen_text', 'logged_text', 'active_text']) AS column_name,
        unnest(['INTEGER', 'FLOAT', 'TIMESTAMP', 'DATETIME', 'BOOLEAN']) AS kind,
        unnest([id_text, score_text, seen_text, logged_text, active_text]) AS text
    FROM raw_readings
),
readings_of_text AS (
    SELECT text,
        regexp_replace(text, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS bare,
        CASE WHEN regexp_full_match(bare, '[+-]?\d+') THEN TRY_CAST(bare AS BIGINT) END AS as_int,
        CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR regexp_full_match(bare, '(?i)[+-]?(nan|inf|infinity)')
            THEN coalesce(TRY_CAST(bare AS DOUBLE), (regexp_extract(bare, '^-?') || 'inf')::DOUBLE)
        END AS as_float,
        CASE WHEN NOT starts_with(text, '0000') AND regexp_full_match(
                text, '\d{4}-\d\d?-\d\d?( ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d( (?i:utc|gmt))?)?')
            THEN try_strptime(regexp_replace(text, ' \pL+$', ''), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
        END AS as_time
    FROM (SELECT text FROM landed_texts UNION SELECT text FROM raw_texts)
),
cells AS (
    SELECT file_name, line_no, table_name, names[place] AS column_name, kinds[place] AS kind, text,
        CASE WHEN kind = 'INTEGER' THEN as_int END AS valid_int,
        CASE WHEN kind = 'FLOAT' THEN as_float END AS valid_float,
        CASE WHEN kind IN ('TIMESTAMP', 'DATETIME') THEN as_time END AS valid_time,
        text <> '' AND kind <> 'STRING'
            AND valid_int IS NULL AND valid_float IS NULL AND valid_time IS NULL AS invalid
    FROM landed_texts JOIN registered USING (table_name) JOIN readings_of_text USING (text)
    WHERE width = len(names)
),
stored_cells AS (
    SELECT file_name, line_no, column_name, table_name,
        CASE WHEN kind = 'STRING' THEN text
            WHEN kind NOT IN ('INTEGER', 'FLOAT', 'TIMESTAMP', 'DATETIME') THEN ''
        END AS text_value,
        CASE WHEN kind = 'INTEGER' THEN coalesce(valid_int, 0) END AS int_value,
        CASE WHEN kind = 'FLOAT' THEN coalesce(valid_float, 0) END AS float_value,
        CASE WHEN kind IN ('TIMESTAMP', 'DATETIME')
            THEN coalesce(valid_time, TIMESTAMP '1970-01-01') END AS time_value
    FROM cells
),
payments AS (
    SELECT exported_at, file_name, line_no, ids.as_int AS payment_id, fields[2] AS name,
        coalesce(amounts.as_float, 0) AS amount,
        coalesce(times.as_time, TIMESTAMP '1970-01-01') AS paid, fields[5] AS memo
    FROM data_lines
    JOIN readings_of_text ids ON ids.text = fields[1]
    JOIN readings_of_text amounts ON amounts.text = fields[3]
    JOIN readings_of_text times ON times.text = fields[4]
    WHERE feed = 'landing' AND table_name = 'payments' AND len(fields) = 5
)
