SELECT t.* EXCLUDE (load_day), start_day
FROM card_transactions t
JOIN (SELECT DISTINCT entity_id, start_day, end_day FROM marks WHERE kind = 'terminal')
    ON entity_id = terminal_id AND tx_time_days BETWEEN start_day AND end_day
