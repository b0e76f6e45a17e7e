WITH ages AS (
    SELECT load_day, tx_amount,
        (
            SELECT min(t.tx_time_days - start_day) FROM marks
            WHERE kind = 'customer' AND entity_id = t.customer_id AND start_day <= t.tx_time_days
        ) AS customer_age,
        (
            SELECT min(t.tx_time_days - start_day) FROM marks
            WHERE kind = 'terminal' AND entity_id = t.terminal_id AND start_day <= t.tx_time_days
        ) AS terminal_age
    FROM card_transactions t
),
settings AS (
    FROM unnest([150, 220, 300]) a(threshold), unnest([14, 28, 56]) b(terminal_days),
        unnest([7, 14, 28]) c(customer_days)
)
SELECT threshold, terminal_days, customer_days,
    count(load_day) FILTER (scenario = 0) AS n_scenario_0,
    count(load_day) FILTER (scenario = 1) AS n_scenario_1,
    count(load_day) FILTER (scenario = 2) AS n_scenario_2,
    count(load_day) FILTER (scenario = 3) AS n_scenario_3
FROM (
    SELECT *,
        CASE WHEN customer_age < customer_days THEN 3 WHEN terminal_age < terminal_days THEN 2
            WHEN tx_amount > threshold THEN 1 ELSE 0 END AS scenario
    FROM settings LEFT JOIN ages ON true
)
GROUP BY ALL
