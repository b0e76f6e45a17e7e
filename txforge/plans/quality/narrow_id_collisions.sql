WITH ids AS (
    SELECT 'customer' AS kind, customer_id AS id, count(load_day) AS n_tx
    FROM customer_profiles LEFT JOIN card_transactions USING (customer_id) GROUP BY ALL
    UNION ALL
    SELECT 'terminal', terminal_id, count(load_day)
    FROM terminal_profiles LEFT JOIN card_transactions USING (terminal_id) GROUP BY ALL
)
SELECT kind, ((id & 2147483647) - (id & 2147483648))::INTEGER AS id_32, count(*) AS n_ids,
    min(id) AS smallest_id, max(id) AS largest_id, sum(n_tx)::BIGINT AS n_tx
FROM ids
GROUP BY ALL
HAVING count(*) > 1
