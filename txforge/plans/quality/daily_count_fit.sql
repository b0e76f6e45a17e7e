WITH rates AS (
    SELECT customer_id, mean_nb_tx_per_day AS rate FROM customer_profiles WHERE rate >= 0
),
customer_days AS (
    SELECT customer_id, tx_time_days, least(count(load_day), 10) AS n
    FROM (FROM rates, (SELECT DISTINCT tx_time_days FROM card_transactions))
    LEFT JOIN card_transactions USING (customer_id, tx_time_days)
    WHERE tx_time_days IS NOT NULL
    GROUP BY ALL
),
chances AS (
    SELECT n, sum(exp(-rate) * pow(rate, n) / factorial(n::INTEGER)) AS customers
    FROM rates, range(10) counts(n) GROUP BY n
)
SELECT k::INTEGER AS n_payments,
    (SELECT count(*) FROM customer_days WHERE n = k) AS observed_days,
    (SELECT count(DISTINCT tx_time_days) FROM card_transactions) * coalesce(
        (SELECT customers FROM chances WHERE n = k),
        (SELECT count(*) FROM rates) - (SELECT sum(customers) FROM chances),
        0
    ) AS expected_days
FROM range(11) counts(k)
