SELECT (floor((tx_time_days - 1) / 7) + 1)::INTEGER AS week_no, count(*) AS n_rows,
    count(DISTINCT customer_id) AS n_customers, sum(tx_amount) AS total_amount,
    min(tx_datetime) AS first_at, max(tx_datetime) AS last_at
FROM card_transactions
GROUP BY ALL
