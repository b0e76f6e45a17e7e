WITH curve AS (
    SELECT pct::INTEGER AS threshold_pct,
        count(*) FILTER (ratio > pct / 100 AND tx_fraud = 1) AS n_caught,
        count(*) FILTER (ratio > pct / 100 AND tx_fraud = 0) AS n_false,
        count(*) FILTER (ratio <= pct / 100 AND tx_fraud = 1) AS n_missed,
        10 * n_false + coalesce(
            sum(tx_amount ORDER BY tx_amount)
                FILTER (ratio <= pct / 100 AND tx_fraud = 1 AND tx_amount > 0),
            0
        ) AS total_cost
    FROM range(0, 1001, 25) thresholds(pct) LEFT JOIN rated ON true
    GROUP BY pct
)
SELECT *, row_number() OVER (ORDER BY total_cost, threshold_pct) = 1 AS is_best FROM curve
