-- What the operators compute, stated by brute force for the jobs' statements to build on.
WITH entries AS (
    SELECT 'terminal' AS kind, ter_1 AS id_1, ter_2 AS id_2, start_day, load_day, 28 AS n_days
    FROM compromised_terminals
    UNION ALL
    SELECT 'customer', cust_1, cust_2, start_day, load_day, 14
    FROM compromised_customers
),
marks AS (
    SELECT kind, entity_id, start_day, start_day + n_days - 1 AS end_day, load_day
    FROM (SELECT *, unnest([id_1, id_2]) AS entity_id FROM entries)
    WHERE entity_id IS NOT NULL AND start_day IS NOT NULL
),
marked_days AS (
    SELECT kind, entity_id, unnest(generate_series(start_day, end_day))::INTEGER AS day_no
    FROM marks
),
periods AS (
    SELECT kind, entity_id, min(day_no) AS start_day, max(day_no) AS end_day
    FROM (
        SELECT *, day_no - dense_rank() OVER (PARTITION BY kind, entity_id ORDER BY day_no) AS run
        FROM marked_days
    )
    GROUP BY kind, entity_id, run
),
rule_hits AS (
    SELECT t.*,
        EXISTS (
            FROM marks m WHERE m.kind = 'customer' AND m.entity_id = t.customer_id
                AND t.tx_time_days BETWEEN m.start_day AND m.end_day
        ) AS customer_hit,
        EXISTS (
            FROM marks m WHERE m.kind = 'terminal' AND m.entity_id = t.terminal_id
                AND t.tx_time_days BETWEEN m.start_day AND m.end_day
        ) AS terminal_hit,
        coalesce(t.tx_amount > 220, false) AS amount_hit
    FROM card_transactions t
),
labelled AS (
    SELECT * REPLACE (if(customer_hit, tx_amount * 5, tx_amount) AS tx_amount),
        CASE WHEN customer_hit THEN 3 WHEN terminal_hit THEN 2 WHEN amount_hit THEN 1 ELSE 0 END
            AS tx_fraud_scenario,
        (customer_hit OR terminal_hit OR amount_hit)::INTEGER AS tx_fraud
    FROM rule_hits
),
rated AS (
    SELECT l.*, l.tx_amount / c.mean_amount AS ratio
    FROM labelled l JOIN customer_profiles c USING (customer_id)
    WHERE l.tx_amount IS NOT NULL AND c.mean_amount > 0
),
distances AS NOT MATERIALIZED (
    SELECT customer_id, terminal_id,
        (x_customer_id - x_terminal_id) * (x_customer_id - x_terminal_id)
            + (y_customer_id - y_terminal_id) * (y_customer_id - y_terminal_id) AS squared
    FROM customer_profiles, terminal_profiles
),
reach AS (
    SELECT * FROM distances WHERE squared < 25
),
current_terminals AS (
    SELECT terminal_id, x_terminal_id, y_terminal_id, update_id AS last_update_id
    FROM terminal_updates
    WINDOW newest_first AS (PARTITION BY terminal_id ORDER BY changed_at DESC, update_id DESC)
    QUALIFY NOT is_closed AND row_number() OVER newest_first = 1
    UNION ALL
    SELECT terminal_id, x_terminal_id, y_terminal_id, NULL
    FROM terminal_profiles ANTI JOIN terminal_updates USING (terminal_id)
),
good_lines AS (
    SELECT * FROM (
        SELECT line_id,
            try_cast(f[1] AS TIMESTAMPTZ) AS tx_datetime,
            try_cast(f[2] AS BIGINT) AS customer_id,
            try_cast(f[3] AS BIGINT) AS terminal_id,
            try_cast(f[4] AS DOUBLE) AS tx_amount,
            try_cast(f[5] AS INTEGER) AS tx_time_seconds,
            try_cast(f[6] AS INTEGER) AS tx_time_days
        FROM (
            SELECT line_id, [trim(field, ' ') FOR field IN string_split(line_text, ',')] AS f
            FROM transaction_lines
        )
        WHERE regexp_full_match(
            array_to_string(f, ','),
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}(Z|[+-]\d\d:[0-5]\d)'
                || '(,[+-]?\d+){2},[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?(,[+-]?\d+){2}'
        )
    )
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(tx_amount)
)
