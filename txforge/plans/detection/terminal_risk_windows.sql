SELECT DISTINCT ON (terminal_id, tx_time_days) terminal_id, tx_time_days,
    count(*) OVER one AS n_1d, coalesce(avg(tx_fraud) OVER one, 0) AS risk_1d,
    count(*) OVER seven AS n_7d, coalesce(avg(tx_fraud) OVER seven, 0) AS risk_7d,
    count(*) OVER thirty AS n_30d, coalesce(avg(tx_fraud) OVER thirty, 0) AS risk_30d
FROM labelled
WHERE terminal_id IS NOT NULL AND tx_time_days IS NOT NULL
WINDOW terminal AS (PARTITION BY terminal_id ORDER BY tx_time_days),
    one AS (terminal RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING),
    seven AS (terminal RANGE BETWEEN 13 PRECEDING AND 7 PRECEDING),
    thirty AS (terminal RANGE BETWEEN 36 PRECEDING AND 7 PRECEDING)
