SELECT tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds, tx_time_days,
    tx_fraud_scenario, tx_fraud,
    CASE
        WHEN t.load_day > 120 THEN NULL
        WHEN EXISTS (
            FROM marks m WHERE m.kind = 'customer' AND m.entity_id = t.customer_id
                AND t.tx_time_days BETWEEN m.start_day AND m.end_day AND m.load_day <= 120
        ) THEN 3
        WHEN EXISTS (
            FROM marks m WHERE m.kind = 'terminal' AND m.entity_id = t.terminal_id
                AND t.tx_time_days BETWEEN m.start_day AND m.end_day AND m.load_day <= 120
        ) THEN 2
        ELSE amount_hit::INTEGER
    END AS old_scenario
FROM labelled t
