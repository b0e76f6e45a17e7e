SELECT e.*,
    (
        SELECT min(start_day) FROM marks
        WHERE kind = 'customer' AND entity_id = e.customer_id AND start_day >= e.first_day
    ) AS next_listed_day
FROM (
    SELECT customer_id, count(*) AS n_tx, count(DISTINCT terminal_id) AS n_terminals,
        min(tx_time_days) AS first_day, max(tx_time_days) AS last_day
    FROM rule_hits WHERE terminal_hit AND customer_id IS NOT NULL GROUP BY customer_id
) e
