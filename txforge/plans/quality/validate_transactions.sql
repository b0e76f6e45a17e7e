SELECT * FROM (
    SELECT * EXCLUDE (load_day),
        list_filter([
            CASE WHEN tx_amount <= 0 THEN 'amount_not_positive' END,
            CASE WHEN tx_datetime IS NULL OR customer_id IS NULL OR terminal_id IS NULL
                OR tx_amount IS NULL OR tx_time_seconds IS NULL OR tx_time_days IS NULL
                THEN 'missing_field' END,
            CASE WHEN tx_time_seconds NOT BETWEEN 1 AND 86399 THEN 'outside_day' END,
            CASE WHEN epoch(tx_datetime)
                <> epoch(DATE '2021-12-07' + tx_time_days) + tx_time_seconds
                THEN 'time_mismatch' END,
            CASE WHEN customer_id IS NOT NULL
                AND customer_id NOT IN (SELECT customer_id FROM customer_profiles)
                THEN 'unknown_customer' END,
            CASE WHEN terminal_id IS NOT NULL
                AND terminal_id NOT IN (SELECT terminal_id FROM terminal_profiles)
                THEN 'unknown_terminal' END
        ], lambda fault: fault IS NOT NULL) AS faults
    FROM card_transactions
)
WHERE len(faults) > 0
