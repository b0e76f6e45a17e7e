SELECT c.*, coalesce(r.ids, []) AS available_terminals
FROM customer_profiles c
LEFT JOIN (
    SELECT customer_id, list(terminal_id ORDER BY terminal_id) AS ids FROM reach GROUP BY ALL
) r USING (customer_id)
