SELECT job, date_trunc('month', paid)::DATE AS paid_month, count(*) AS payment_count,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM payments LEFT JOIN first_entries USING (name)
GROUP BY ALL
