SELECT DISTINCT * EXCLUDE (load_day) FROM card_transactions
