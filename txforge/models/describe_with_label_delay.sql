WITH payments AS (
    SELECT l.*, if(c.mean_amount > 0, l.tx_amount / c.mean_amount, NULL) AS amount_ratio,
        (amount_ratio > 2.5)::INTEGER AS high
    FROM labelled l LEFT JOIN customer_profiles c USING (customer_id)
),
cards AS (
    SELECT customer_id, d.tx_time_days,
        avg(high) FILTER (p.tx_time_days = d.tx_time_days) AS card_high_share_today,
        avg(high) FILTER (d.tx_time_days - p.tx_time_days BETWEEN 1 AND 5)
            AS card_high_share_recently,
        max(d.tx_time_days - p.tx_time_days) FILTER (high = 1) AS card_days_since_first_high
    FROM (SELECT DISTINCT customer_id, tx_time_days FROM payments) d
    JOIN payments p USING (customer_id)
    WHERE d.tx_time_days - p.tx_time_days BETWEEN 0 AND 28
    GROUP BY customer_id, d.tx_time_days
    HAVING min(d.tx_time_days - p.tx_time_days) FILTER (high = 1) < 14
),
terminal_days AS (
    SELECT terminal_id, tx_time_days, min(tx_fraud) = 0 AS is_cleared,
        least(2, count(DISTINCT customer_id) FILTER (
            tx_fraud = 1 AND (high = 1 OR tx_amount > 220) IS NOT TRUE
        )) AS n_victims
    FROM payments
    GROUP BY terminal_id, tx_time_days
),
known AS (
    SELECT terminal_id, d.tx_time_days, p.is_cleared, p.n_victims,
        d.tx_time_days - p.tx_time_days AS days_ago,
        min(if(p.is_cleared, days_ago, NULL)) OVER (PARTITION BY terminal_id, d.tx_time_days)
            AS cleared_days_ago
    FROM terminal_days d JOIN terminal_days p USING (terminal_id)
    WHERE days_ago >= 7
),
terminals AS (
    SELECT terminal_id, tx_time_days,
        (sum(n_victims) FILTER (cleared_days_ago IS NULL OR days_ago < cleared_days_ago))::BIGINT
            AS terminal_fraud_streak,
        max(days_ago) FILTER (days_ago <= 63 AND n_victims > 0 AND NOT is_cleared)
            AS terminal_days_since_first_fraud,
        min(cleared_days_ago) AS terminal_days_since_genuine
    FROM known
    GROUP BY terminal_id, tx_time_days
    HAVING terminal_fraud_streak > 0
)
SELECT tx_datetime, customer_id, terminal_id, tx_amount, tx_time_days, tx_fraud_scenario, tx_fraud,
    amount_ratio, card_high_share_today, card_high_share_recently, card_days_since_first_high,
    terminal_fraud_streak, terminal_days_since_first_fraud, terminal_days_since_genuine
FROM payments
LEFT JOIN cards USING (customer_id, tx_time_days)
LEFT JOIN terminals USING (terminal_id, tx_time_days)
