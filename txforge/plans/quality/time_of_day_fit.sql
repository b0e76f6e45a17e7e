-- The bell curve is integrated second by second, by the midpoint rule.
WITH expected AS (
    SELECT (s // 3600)::INTEGER AS hour_no, sum(exp(-pow((s + 0.5 - 43200) / 20000, 2) / 2)) AS mass
    FROM range(86400) seconds(s) GROUP BY ALL
),
observed AS (
    SELECT tx_time_seconds // 3600 AS hour_no, count(*) AS n
    FROM card_transactions WHERE tx_time_seconds BETWEEN 1 AND 86399 GROUP BY ALL
)
SELECT hour_no, coalesce(n, 0) AS n_tx, n_tx / sum(n) OVER () AS observed_share,
    mass / sum(mass) OVER () AS expected_share
FROM expected LEFT JOIN observed USING (hour_no)
