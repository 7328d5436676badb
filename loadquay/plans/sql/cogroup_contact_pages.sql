WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY name
        ORDER BY list_position(['email', 'phone', 'address'], feed), exported_at, file_name, line_no
    ) AS place
    FROM feed_records WHERE feed <> 'job'
)
SELECT name, (place - 1) // 1000 + 1 AS page_no,
    coalesce(list(value ORDER BY place) FILTER (feed = 'email'), []) AS emails,
    coalesce(list(value ORDER BY place) FILTER (feed = 'phone'), []) AS phones,
    coalesce(list(value ORDER BY place) FILTER (feed = 'address'), []) AS addresses
FROM placed GROUP BY ALL
