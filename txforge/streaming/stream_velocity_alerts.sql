SELECT customer_id, to_timestamp((floor(epoch(tx_datetime) / 900) - back) * 900) AS window_start,
    count(*) AS n_tx, max(tx_amount) AS max_amount
FROM card_transactions, range(4) quarters(back)
WHERE customer_id IS NOT NULL AND tx_datetime IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5
