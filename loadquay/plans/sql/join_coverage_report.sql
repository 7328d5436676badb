SELECT side, count(left_rows) AS distinct_names,
    coalesce(sum(left_rows), 0)::BIGINT AS left_rows,
    coalesce(sum(right_rows), 0)::BIGINT AS right_rows,
    coalesce(sum(left_rows * right_rows), 0)::BIGINT AS pair_count
FROM (VALUES ('both'), ('left_only'), ('right_only')) sides(side)
LEFT JOIN name_rows ON side =
    CASE WHEN right_rows = 0 THEN 'left_only' WHEN left_rows = 0 THEN 'right_only' ELSE 'both' END
GROUP BY side
