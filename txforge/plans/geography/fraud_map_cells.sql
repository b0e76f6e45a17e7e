SELECT if(y_terminal_id IS NULL, NULL, floor(x_terminal_id / 5))::BIGINT AS cell_x,
    if(x_terminal_id IS NULL, NULL, floor(y_terminal_id / 5))::BIGINT AS cell_y,
    count(DISTINCT terminal_id) AS n_terminals, count(*) AS n_tx, sum(tx_fraud)::BIGINT AS n_fraud,
    avg(tx_fraud) AS fraud_rate
FROM labelled LEFT JOIN terminal_profiles USING (terminal_id)
GROUP BY ALL
