WITH known AS (
    SELECT *, 1 + (load_day > 60)::INTEGER + (load_day > 120)::INTEGER AS run_no FROM marks
),
delivered AS (
    SELECT *, 1 + (load_day > 60)::INTEGER + (load_day > 120)::INTEGER AS run_no
    FROM card_transactions
),
judged AS (
    SELECT t.*,
        CASE
            WHEN EXISTS (
                FROM known m WHERE m.kind = 'customer' AND m.entity_id = t.customer_id
                    AND t.tx_time_days BETWEEN m.start_day AND m.end_day AND m.run_no <= t.run_no
            ) THEN 3
            WHEN EXISTS (
                FROM known m WHERE m.kind = 'terminal' AND m.entity_id = t.terminal_id
                    AND t.tx_time_days BETWEEN m.start_day AND m.end_day AND m.run_no <= t.run_no
            ) THEN 2
            WHEN t.tx_amount > 220 THEN 1 ELSE 0
        END AS scenario
    FROM delivered t
)
SELECT tx_datetime, customer_id, terminal_id,
    if(scenario = 3, tx_amount * 5, tx_amount) AS tx_amount, tx_time_seconds, tx_time_days,
    scenario AS tx_fraud_scenario, (scenario > 0)::INTEGER AS tx_fraud, run_no
FROM judged
