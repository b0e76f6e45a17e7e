SELECT customer_hit, terminal_hit, amount_hit,
    CASE WHEN customer_hit THEN 3 WHEN terminal_hit THEN 2 ELSE amount_hit::INTEGER END AS scenario,
    count(*) AS n_tx, coalesce(sum(tx_amount), 0) AS total_amount
FROM rule_hits
GROUP BY ALL
