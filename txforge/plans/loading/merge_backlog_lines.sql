SELECT line_id,
    CASE WHEN line_id IN (SELECT line_id FROM good_lines NATURAL JOIN card_transactions)
            THEN 'present'
        WHEN line_id > min(line_id) OVER same_payment THEN 'repeat'
        ELSE 'inserted' END AS outcome
FROM good_lines
WINDOW same_payment AS (
    PARTITION BY tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds, tx_time_days
)
