WITH cards AS (
    SELECT tx_time_days, max(tx_fraud) = 1 AS is_defrauded,
        row_number() OVER (PARTITION BY tx_time_days ORDER BY max(ratio) DESC, customer_id) <= 20
            AS is_checked
    FROM rated WHERE tx_time_days IS NOT NULL GROUP BY tx_time_days, customer_id
)
SELECT tx_time_days, count(*) FILTER (is_checked) AS n_reviewed,
    count(*) FILTER (is_defrauded) AS n_defrauded,
    count(*) FILTER (is_checked AND is_defrauded) AS n_found,
    n_found / n_reviewed AS card_precision
FROM cards
GROUP BY tx_time_days
