WITH visits AS (
    SELECT DISTINCT customer_id, tx_datetime, terminal_id, x_terminal_id AS x, y_terminal_id AS y
    FROM card_transactions JOIN terminal_profiles USING (terminal_id)
),
moves AS (
    SELECT customer_id, tx_datetime, terminal_id,
        lag(terminal_id) OVER card AS previous_terminal_id,
        floor(epoch(tx_datetime) - lag(epoch(tx_datetime)) OVER card)::BIGINT AS gap_seconds,
        x - lag(x) OVER card AS dx, y - lag(y) OVER card AS dy
    FROM visits
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW card AS (PARTITION BY customer_id ORDER BY tx_datetime, terminal_id)
)
SELECT * EXCLUDE (dx, dy), sqrt(dx * dx + dy * dy) AS distance
FROM moves
WHERE gap_seconds <= 600 AND dx * dx + dy * dy >= 100
