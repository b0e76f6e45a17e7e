WITH used AS (
    SELECT (floor((tx_time_days - 1) / 7) + 1)::INTEGER AS week_no,
        least(greatest(floor(tx_amount / 20), 0), 11) AS own_bin
    FROM card_transactions WHERE tx_amount IS NOT NULL AND tx_time_days IS NOT NULL
),
weekly AS (
    SELECT week_no, bin, count(*) AS n, (count(*) FILTER (own_bin = bin) + 0.5) / (n + 6) AS p
    FROM used, range(12) bins(bin) GROUP BY week_no, bin
),
baseline AS (
    SELECT bin,
        (count(*) FILTER (own_bin = bin AND week_no <= 4) + 0.5)
            / (count(*) FILTER (week_no <= 4) + 6) AS q
    FROM used, range(12) bins(bin) GROUP BY bin
)
SELECT week_no, n AS n_tx, sum((p - q) * ln(p / q)) AS psi
FROM weekly JOIN baseline USING (bin)
GROUP BY ALL
