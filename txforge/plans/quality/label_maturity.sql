WITH exposed AS (
    SELECT t.tx_time_days, (
        SELECT min(m.load_day) FROM marks m
        WHERE m.entity_id = if(m.kind = 'customer', t.customer_id, t.terminal_id)
            AND t.tx_time_days BETWEEN m.start_day AND m.end_day
    ) AS reported
    FROM labelled t
    WHERE t.tx_fraud_scenario >= 2
)
SELECT greatest(reported - tx_time_days, 0) AS delay_days, count(*) AS n_tx,
    (sum(count(*)) OVER (ORDER BY delay_days))::BIGINT AS n_known,
    n_known / sum(count(*)) OVER () AS known_share
FROM exposed
GROUP BY delay_days
