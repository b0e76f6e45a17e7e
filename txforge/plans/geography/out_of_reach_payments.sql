SELECT customer_id, terminal_id, sqrt(squared) AS distance, count(*) AS n_tx,
    coalesce(sum(tx_amount), 0) AS total_amount
FROM card_transactions JOIN distances USING (customer_id, terminal_id)
WHERE squared >= 25
GROUP BY ALL
