SELECT count(*) AS n_transactions,
    (SELECT count(*) FROM customer_profiles) AS n_customers,
    (SELECT count(*) FROM terminal_profiles) AS n_terminals,
    (SELECT count(*) FROM customer_profiles ANTI JOIN card_transactions USING (customer_id))
        AS n_idle_customers,
    (SELECT count(*) FROM terminal_profiles ANTI JOIN card_transactions USING (terminal_id))
        AS n_idle_terminals,
    min(tx_time_days) AS min_day, max(tx_time_days) AS max_day,
    count(DISTINCT tx_time_days) AS n_days
FROM card_transactions
