SELECT name, value AS phone, address
FROM feed_records
LEFT JOIN (
    SELECT name, min(value) AS address FROM feed_records WHERE feed = 'address' GROUP BY name
) USING (name)
WHERE feed = 'phone'
