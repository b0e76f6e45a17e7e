SELECT terminal_id, count(DISTINCT entity_id) AS n_victims,
    count(DISTINCT customer_id) AS n_customers, n_victims / n_customers AS victim_share,
    EXISTS (FROM compromised_terminals WHERE t.terminal_id IN (ter_1, ter_2)) AS is_listed
FROM card_transactions t
LEFT JOIN marks
    ON kind = 'customer' AND entity_id = customer_id AND start_day - tx_time_days BETWEEN 1 AND 14
WHERE customer_id IS NOT NULL AND terminal_id IS NOT NULL AND tx_time_days IS NOT NULL
GROUP BY terminal_id
HAVING n_victims >= 3
