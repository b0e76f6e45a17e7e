WITH shares AS (
    SELECT terminal_id,
        greatest(coalesce(mean_nb_tx_per_day, 0), 0) / count(*) OVER (PARTITION BY customer_id)
            AS per_day
    FROM reach JOIN customer_profiles USING (customer_id)
)
SELECT p.terminal_id, count(per_day) AS n_in_reach, coalesce(sum(per_day), 0) AS expected_per_day,
    (SELECT count(tx_time_days) FROM card_transactions t WHERE t.terminal_id = p.terminal_id)
        / (SELECT greatest(count(DISTINCT tx_time_days), 1) FROM card_transactions)
        AS observed_per_day
FROM terminal_profiles p LEFT JOIN shares USING (terminal_id)
GROUP BY p.terminal_id
