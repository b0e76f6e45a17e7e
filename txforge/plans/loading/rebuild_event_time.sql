SELECT to_timestamp(rebuilt) AS tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds,
    tx_time_days, floor(epoch(t.tx_datetime) - rebuilt)::BIGINT AS shift_seconds
FROM (
    SELECT *, epoch(DATE '2021-12-07' + tx_time_days) + tx_time_seconds AS rebuilt
    FROM card_transactions
    WHERE tx_time_days IS NOT NULL AND tx_time_seconds BETWEEN 1 AND 86399
) t
