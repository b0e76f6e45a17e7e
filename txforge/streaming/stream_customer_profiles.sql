SELECT customer_id, count(*) AS n_tx, avg(tx_amount) AS mean_amount,
    stddev_samp(tx_amount) AS std_amount, max(tx_datetime) AS last_at,
    first(terminal_id ORDER BY tx_datetime DESC, terminal_id DESC NULLS LAST) AS last_terminal_id
FROM card_transactions
WHERE customer_id IS NOT NULL AND tx_datetime IS NOT NULL AND tx_amount > 0
GROUP BY customer_id
