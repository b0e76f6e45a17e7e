SELECT terminal_id, to_timestamp(floor(epoch(tx_datetime) / 3600) * 3600) AS hour_start,
    count(*) AS n_tx, count(*) FILTER (tx_amount > 220) AS n_high,
    coalesce(sum(tx_amount), 0) AS total_amount
FROM card_transactions
WHERE terminal_id IS NOT NULL AND tx_datetime IS NOT NULL
GROUP BY ALL
