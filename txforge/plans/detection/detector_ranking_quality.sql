WITH scored AS (
    SELECT detector, if(detector = 'amount', tx_amount, ratio) AS score, tx_fraud
    FROM unnest(['amount', 'ratio']) detectors(detector) LEFT JOIN rated ON true
),
ranked AS (
    SELECT *,
        avg(tx_fraud) OVER (PARTITION BY detector ORDER BY score DESC) AS precision_here,
        sum(1 - tx_fraud) OVER (PARTITION BY detector ORDER BY score)
            - sum(1 - tx_fraud) OVER (PARTITION BY detector, score) / 2 AS genuine_beaten
    FROM scored
)
SELECT detector, count(score) AS n_tx, count(*) FILTER (tx_fraud = 1) AS n_fraud,
    avg(genuine_beaten) FILTER (tx_fraud = 1) / nullif(n_tx - n_fraud, 0) AS roc_auc,
    if(n_fraud < n_tx, avg(precision_here) FILTER (tx_fraud = 1), NULL) AS average_precision
FROM ranked
GROUP BY detector
