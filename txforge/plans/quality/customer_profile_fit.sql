SELECT c.customer_id, count(tx_amount) AS n_tx,
    n_tx / (SELECT nullif(count(DISTINCT tx_time_days), 0) FROM card_transactions) AS observed_rate,
    avg(tx_amount) AS observed_mean, stddev_samp(tx_amount) AS observed_std,
    CASE WHEN std_amount > 0 THEN (observed_mean - mean_amount) * sqrt(n_tx) / std_amount END
        AS mean_z
FROM customer_profiles c
LEFT JOIN card_transactions t ON t.customer_id = c.customer_id AND t.tx_amount > 0
GROUP BY c.customer_id, mean_amount, std_amount
