WITH RECURSIVE payments AS (
    SELECT customer_id, epoch(tx_datetime)::BIGINT AS second, tx_amount, tx_fraud = 1 AS is_fraud,
        tx_amount > 3 * mean_amount AS is_high
    FROM labelled JOIN customer_profiles USING (customer_id)
    WHERE tx_datetime IS NOT NULL AND mean_amount > 0
),
blocks(customer_id, start) AS (
    SELECT customer_id, min(second) FROM payments WHERE is_high GROUP BY customer_id
    UNION ALL
    SELECT customer_id, min(second) FROM blocks JOIN payments USING (customer_id)
    WHERE is_high AND second > start + 14 * 86400
    GROUP BY customer_id
)
SELECT customer_id, to_timestamp(start) AS blocked_at,
    bool_or(is_fraud) FILTER (second = start AND is_high) AS is_justified,
    count(*) FILTER (second > start AND is_fraud) AS n_fraud_stopped,
    count(*) FILTER (second > start AND NOT is_fraud) AS n_genuine_declined,
    coalesce(sum(tx_amount) FILTER (second > start AND is_fraud AND tx_amount > 0), 0)
        AS amount_saved
FROM blocks JOIN payments USING (customer_id)
WHERE second BETWEEN start AND start + 14 * 86400
GROUP BY customer_id, start
