SELECT name, state, gender, TRY_CAST(n.year AS BIGINT) AS year,
    TRY_CAST(n.number AS DECIMAL(38, 9)) AS number, created_date, NULL::VARCHAR AS remark
FROM name_counts n
WHERE regexp_full_match(coalesce(n.number, ''), '([+-]?\d{1,29}(\.\d{1,9})?)?')
    AND (coalesce(n.year, '') = '' OR regexp_full_match(n.year, '[\t-\r ]*[+-]?\d+[\t-\r ]*')
        AND TRY_CAST(n.year AS BIGINT) IS NOT NULL)
