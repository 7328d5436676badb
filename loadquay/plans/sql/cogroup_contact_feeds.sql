SELECT name,
    coalesce(list(value ORDER BY place) FILTER (feed = 'email'), []) AS emails,
    coalesce(list(value ORDER BY place) FILTER (feed = 'phone'), []) AS phones,
    coalesce(list(value ORDER BY place) FILTER (feed = 'address'), []) AS addresses
FROM (SELECT *, (exported_at, file_name, line_no) AS place FROM feed_records WHERE feed <> 'job')
GROUP BY name
