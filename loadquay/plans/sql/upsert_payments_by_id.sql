SELECT payment_id, name, amount, paid, memo
FROM payments
WHERE payment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY payment_id ORDER BY exported_at DESC, file_name DESC, line_no DESC
) = 1
