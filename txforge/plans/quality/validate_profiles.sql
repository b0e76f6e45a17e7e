SELECT 'terminal' AS kind, terminal_id AS entity_id, 'no_position' AS fault
FROM terminal_profiles WHERE x_terminal_id IS NULL OR y_terminal_id IS NULL
UNION ALL
SELECT 'customer', customer_id, 'no_position'
FROM customer_profiles WHERE x_customer_id IS NULL OR y_customer_id IS NULL
UNION ALL
SELECT 'customer', customer_id, 'bad_mean'
FROM customer_profiles WHERE (mean_amount >= 5 AND mean_amount < 100) IS NOT TRUE
UNION ALL
SELECT 'customer', customer_id, 'bad_rate'
FROM customer_profiles WHERE (mean_nb_tx_per_day >= 0 AND mean_nb_tx_per_day < 4) IS NOT TRUE
UNION ALL
SELECT 'customer', customer_id, 'bad_std'
FROM customer_profiles WHERE std_amount IS NULL OR abs(std_amount - mean_amount / 2) > 1e-9
UNION ALL
SELECT 'customer', customer_id, 'no_terminal'
FROM customer_profiles ANTI JOIN reach USING (customer_id)
WHERE x_customer_id IS NOT NULL AND y_customer_id IS NOT NULL
