WITH reach_now AS (
    SELECT customer_id, terminal_id, true AS is_now
    FROM customer_profiles, current_terminals
    WHERE (x_customer_id - x_terminal_id) * (x_customer_id - x_terminal_id)
        + (y_customer_id - y_terminal_id) * (y_customer_id - y_terminal_id) < 25
)
SELECT customer_id,
    coalesce(list(terminal_id ORDER BY terminal_id) FILTER (squared IS NULL), []) AS gained,
    coalesce(list(terminal_id ORDER BY terminal_id) FILTER (is_now IS NULL), []) AS lost,
    count(is_now) AS n_available
FROM reach FULL JOIN reach_now USING (customer_id, terminal_id)
GROUP BY customer_id
HAVING len(gained) + len(lost) > 0
