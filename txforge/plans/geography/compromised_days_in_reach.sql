WITH exposed AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, day_no) AS at_once
    FROM (
        SELECT DISTINCT customer_id, terminal_id, day_no
        FROM reach JOIN marked_days ON kind = 'terminal' AND entity_id = terminal_id
    )
)
SELECT customer_id, count(DISTINCT terminal_id) AS n_terminals, count(DISTINCT day_no) AS n_days,
    coalesce(max(at_once), 0) AS peak_terminals
FROM customer_profiles LEFT JOIN exposed USING (customer_id)
GROUP BY customer_id
