SELECT DISTINCT run_id, file_name, table_name,
    list_reduce(
        list_filter([input_path, file_name], lambda piece: piece <> ''),
        lambda path, piece: CASE WHEN path = '' OR starts_with(piece, '/') THEN piece
            WHEN ends_with(path, '/') THEN path || piece ELSE path || '/' || piece END,
        input_bucket
    ) AS path
FROM file_manifest JOIN listed USING (run_id, file_name)
