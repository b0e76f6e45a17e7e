SELECT DISTINCT ON (customer_id, tx_datetime) customer_id, tx_datetime,
    count(*) OVER one AS n_1d, avg(tx_amount) OVER one AS mean_1d,
    count(*) OVER seven AS n_7d, avg(tx_amount) OVER seven AS mean_7d,
    count(*) OVER thirty AS n_30d, avg(tx_amount) OVER thirty AS mean_30d
FROM card_transactions
WHERE customer_id IS NOT NULL AND tx_datetime IS NOT NULL
WINDOW card AS (PARTITION BY customer_id ORDER BY epoch(tx_datetime)),
    one AS (card RANGE (86400 - 1) PRECEDING),
    seven AS (card RANGE (7 * 86400 - 1) PRECEDING),
    thirty AS (card RANGE (30 * 86400 - 1) PRECEDING)
