SELECT tx_time_days, count(*) AS n_tx,
    count(*) FILTER (tx_fraud_scenario = 1) AS n_scenario_1,
    count(*) FILTER (tx_fraud_scenario = 2) AS n_scenario_2,
    count(*) FILTER (tx_fraud_scenario = 3) AS n_scenario_3,
    avg(tx_fraud) AS fraud_rate,
    coalesce(sum(tx_amount) FILTER (tx_fraud = 1), 0) AS fraud_amount
FROM labelled
GROUP BY tx_time_days
