WITH centred AS (
    SELECT customer_id, tx_datetime, terminal_id, tx_amount,
        median(tx_amount) OVER (PARTITION BY customer_id) AS median_amount
    FROM card_transactions WHERE customer_id IS NOT NULL AND tx_amount IS NOT NULL
)
SELECT *,
    0.6745 * (tx_amount - median_amount)
        / nullif(median(abs(tx_amount - median_amount)) OVER (PARTITION BY customer_id), 0)
        AS robust_z
FROM centred
QUALIFY robust_z > 3.5
