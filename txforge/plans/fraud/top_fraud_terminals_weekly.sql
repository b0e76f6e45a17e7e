SELECT week_no,
    (row_number() OVER (PARTITION BY week_no ORDER BY n_fraud DESC, terminal_id))::INTEGER
        AS rank_no,
    terminal_id, n_fraud, n_tx
FROM (
    SELECT (floor((tx_time_days - 1) / 7) + 1)::INTEGER AS week_no, terminal_id,
        sum(tx_fraud)::BIGINT AS n_fraud, count(*) AS n_tx
    FROM labelled WHERE terminal_id IS NOT NULL AND tx_time_days IS NOT NULL GROUP BY ALL
)
WHERE n_fraud > 0
QUALIFY rank_no <= 10
