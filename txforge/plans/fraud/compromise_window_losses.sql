WITH reported AS (
    SELECT p.*, min(m.load_day) AS report_day
    FROM periods p JOIN marks m USING (kind, entity_id)
    WHERE m.start_day BETWEEN p.start_day AND p.end_day
    GROUP BY ALL
),
sides AS (
    SELECT 'terminal' AS kind, terminal_id AS id, customer_id AS partner, tx_amount, tx_time_days
    FROM card_transactions
    UNION ALL
    SELECT 'customer', customer_id, terminal_id, tx_amount, tx_time_days FROM card_transactions
)
SELECT r.kind, entity_id, start_day, end_day, count(id) AS n_tx,
    count(DISTINCT partner) AS n_partners, coalesce(sum(tx_amount), 0) AS total_amount,
    count(*) FILTER (tx_time_days < report_day) AS n_before_report
FROM reported r
LEFT JOIN sides s
    ON s.kind = r.kind AND id = entity_id AND tx_time_days BETWEEN start_day AND end_day
GROUP BY ALL
