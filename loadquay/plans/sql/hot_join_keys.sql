SELECT
    (row_number() OVER (ORDER BY left_rows + right_rows DESC, name NULLS FIRST))::INTEGER AS place,
    name, left_rows, right_rows
FROM name_rows
QUALIFY place <= 100
