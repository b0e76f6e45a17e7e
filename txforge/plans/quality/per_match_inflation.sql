WITH counted AS (
    SELECT t.*, (
        SELECT greatest(count(*), 1) FROM marked_days m
        WHERE m.kind = 'customer' AND m.entity_id = t.customer_id AND m.day_no = t.tx_time_days
    ) * (
        SELECT greatest(count(*), 1) FROM marked_days m
        WHERE m.kind = 'terminal' AND m.entity_id = t.terminal_id AND m.day_no = t.tx_time_days
    ) AS n_matches
    FROM labelled t
)
SELECT tx_fraud_scenario AS scenario, count(*) AS n_tx,
    count(*) FILTER (n_matches > 1) AS n_repeated,
    sum(n_matches)::BIGINT AS n_rows_per_match,
    coalesce(sum(tx_amount), 0) AS total_amount,
    coalesce(sum(tx_amount * n_matches), 0) AS amount_per_match
FROM counted
GROUP BY scenario
