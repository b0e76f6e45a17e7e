SELECT row_number() OVER (
        ORDER BY tx_datetime NULLS LAST, customer_id NULLS LAST, terminal_id NULLS LAST,
            tx_amount NULLS LAST, tx_time_seconds NULLS LAST, tx_time_days NULLS LAST, load_day
    ) AS tx_no,
    *
FROM card_transactions
