SELECT tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds, tx_time_days,
    tx_fraud_scenario, tx_fraud
FROM labelled
