WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY name ORDER BY loaded_at, entry_id) AS place,
        place - row_number() OVER (PARTITION BY name, job ORDER BY loaded_at, entry_id) AS island
    FROM (SELECT DISTINCT * FROM people WHERE name IS NOT NULL)
),
stretches AS (
    SELECT name, job, min(place) AS place, min(loaded_at) AS valid_from, count(*) AS entries
    FROM islands GROUP BY name, job, island
)
SELECT name, row_number() OVER in_order AS version_no, job, valid_from,
    lead(valid_from) OVER in_order AS valid_to, entries
FROM stretches
WINDOW in_order AS (PARTITION BY name ORDER BY place)
