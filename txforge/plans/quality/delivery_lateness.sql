SELECT load_day, count(*) AS n_rows,
    count(*) FILTER (delay IS NULL) AS n_undated,
    count(*) FILTER (delay > 0) AS n_late,
    count(*) FILTER (delay > 7) AS n_over_week,
    count(*) FILTER (delay < 0) AS n_future,
    max(delay) AS max_delay,
    count(DISTINCT tx_time_days) FILTER (delay > 0) AS n_days_reopened
FROM (SELECT *, load_day - tx_time_days AS delay FROM card_transactions)
GROUP BY load_day
