SELECT n.state, state_name, gender,
    CASE WHEN regexp_full_match(n.year, '\d{4}') AND n.year <> '0000'
        THEN make_date(n.year::INTEGER, 1, 1) END AS year,
    name, number, created_date
FROM name_counts n
LEFT JOIN (SELECT state, min(state_name) AS state_name FROM state_names GROUP BY state) s
    ON n.state IS NOT DISTINCT FROM s.state
