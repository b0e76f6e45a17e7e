SELECT t.tx_datetime, t.customer_id, t.terminal_id,
    if(c.kind IS NULL, t.tx_amount, t.tx_amount * 5) AS tx_amount,
    t.tx_time_seconds, t.tx_time_days,
    CASE WHEN c.kind IS NOT NULL THEN 3 WHEN m.kind IS NOT NULL THEN 2
        WHEN t.tx_amount > 220 THEN 1 ELSE 0 END AS tx_fraud_scenario,
    (tx_fraud_scenario > 0)::INTEGER AS tx_fraud
FROM card_transactions t
LEFT JOIN marked_days m
    ON m.kind = 'terminal' AND m.entity_id = t.terminal_id AND m.day_no = t.tx_time_days
LEFT JOIN marked_days c
    ON c.kind = 'customer' AND c.entity_id = t.customer_id AND c.day_no = t.tx_time_days
