WITH reported AS (
    SELECT t.*, if(c.mean_amount > 0, c.mean_amount, NULL) AS usual,
        (
            SELECT min(m.load_day) FROM marks m WHERE m.kind = 'customer'
                AND m.entity_id = t.customer_id AND t.tx_time_days BETWEEN m.start_day AND m.end_day
        ) AS card_reported,
        (
            SELECT min(m.load_day) FROM marks m WHERE m.kind = 'terminal'
                AND m.entity_id = t.terminal_id AND t.tx_time_days BETWEEN m.start_day AND m.end_day
        ) AS terminal_reported
    FROM card_transactions t LEFT JOIN customer_profiles c ON c.customer_id = t.customer_id
),
seen AS (
    SELECT *, today - tx_time_days AS days_ago,
        (if(card_reported <= today, tx_amount * 5, tx_amount) / usual > 2.5)::INTEGER AS high,
        (card_reported <= today OR terminal_reported <= today OR tx_amount > 220) IS TRUE AS fraud
    FROM (
        SELECT 'customer' AS kind, today, reported.*
        FROM (SELECT DISTINCT customer_id AS id, tx_time_days AS today FROM reported)
        JOIN reported ON customer_id = id
        UNION ALL
        SELECT 'terminal', today, reported.*
        FROM (SELECT DISTINCT terminal_id AS id, tx_time_days AS today FROM reported)
        JOIN reported ON terminal_id = id
    )
    WHERE load_day <= today
),
cards AS (
    SELECT customer_id, today AS tx_time_days,
        avg(high) FILTER (days_ago = 0) AS card_high_share_today,
        avg(high) FILTER (days_ago BETWEEN 1 AND 5) AS card_high_share_recently,
        max(days_ago) FILTER (high = 1) AS card_days_since_first_high
    FROM seen
    WHERE kind = 'customer' AND days_ago BETWEEN 0 AND 28
    GROUP BY customer_id, today
    HAVING min(days_ago) FILTER (high = 1) < 14
),
terminal_days AS (
    SELECT terminal_id, today, days_ago, NOT bool_and(fraud) AS is_cleared,
        least(2, count(DISTINCT customer_id) FILTER (
            fraud AND (high = 1 OR tx_amount > 220) IS NOT TRUE
        )) AS n_victims
    FROM seen
    WHERE kind = 'terminal' AND days_ago BETWEEN 7 AND 63
    GROUP BY terminal_id, today, days_ago
),
terminals AS (
    SELECT terminal_id, today AS tx_time_days,
        (sum(n_victims) FILTER (cleared_days_ago IS NULL OR days_ago < cleared_days_ago))::BIGINT
            AS terminal_fraud_streak,
        max(days_ago) FILTER (n_victims > 0 AND NOT is_cleared) AS terminal_days_since_first_fraud,
        min(cleared_days_ago) AS terminal_days_since_genuine
    FROM (
        SELECT *, min(if(is_cleared, days_ago, NULL)) OVER (PARTITION BY terminal_id, today)
            AS cleared_days_ago
        FROM terminal_days
    )
    GROUP BY terminal_id, today
    HAVING terminal_fraud_streak > 0
)
SELECT tx_datetime, customer_id, terminal_id, tx_amount, tx_time_days, tx_fraud_scenario, tx_fraud,
    if(mean_amount > 0, tx_amount / mean_amount, NULL) AS amount_ratio,
    card_high_share_today, card_high_share_recently, card_days_since_first_high,
    terminal_fraud_streak, terminal_days_since_first_fraud, terminal_days_since_genuine
FROM labelled
LEFT JOIN customer_profiles USING (customer_id)
LEFT JOIN cards USING (customer_id, tx_time_days)
LEFT JOIN terminals USING (terminal_id, tx_time_days)
