WITH gaps AS (
    SELECT *,
        epoch(tx_datetime)
            - lag(epoch(tx_datetime)) OVER (PARTITION BY customer_id ORDER BY tx_datetime) AS gap
    FROM card_transactions WHERE customer_id IS NOT NULL AND tx_datetime IS NOT NULL
),
runs AS (
    SELECT *,
        count(*) FILTER (gap > 600) OVER (PARTITION BY customer_id ORDER BY tx_datetime) AS run
    FROM gaps
)
SELECT customer_id, min(tx_datetime) AS first_at, max(tx_datetime) AS last_at, count(*) AS n_tx,
    coalesce(sum(tx_amount), 0) AS total_amount
FROM runs
GROUP BY customer_id, run
HAVING count(*) >= 3
