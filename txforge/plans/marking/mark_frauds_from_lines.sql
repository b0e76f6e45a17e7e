SELECT * REPLACE (if(tx_fraud_scenario = 3, tx_amount * 5, tx_amount) AS tx_amount),
    (tx_fraud_scenario > 0)::INTEGER AS tx_fraud
FROM (
    SELECT *,
        CASE WHEN ('customer', customer_id, tx_time_days) IN (FROM marked_days) THEN 3
            WHEN ('terminal', terminal_id, tx_time_days) IN (FROM marked_days) THEN 2
            WHEN tx_amount > 220 THEN 1 ELSE 0 END AS tx_fraud_scenario
    FROM good_lines
)
