WITH updates AS (
    FROM terminal_updates
    QUALIFY row_number() OVER (PARTITION BY terminal_id, changed_at ORDER BY update_id DESC) = 1
)
SELECT t.tx_datetime, t.customer_id, t.terminal_id,
    CASE WHEN u.is_closed THEN 'closed' WHEN NOT u.is_closed THEN 'updated'
        WHEN p.terminal_id IS NOT NULL THEN 'initial' ELSE 'unknown' END AS terminal_state,
    CASE terminal_state WHEN 'updated' THEN u.x_terminal_id WHEN 'initial' THEN p.x_terminal_id END
        AS x_terminal_id,
    CASE terminal_state WHEN 'updated' THEN u.y_terminal_id WHEN 'initial' THEN p.y_terminal_id END
        AS y_terminal_id
FROM (FROM card_transactions WHERE terminal_id IS NOT NULL AND tx_datetime IS NOT NULL) t
ASOF LEFT JOIN updates u ON u.terminal_id = t.terminal_id AND t.tx_datetime >= u.changed_at
LEFT JOIN terminal_profiles p ON p.terminal_id = t.terminal_id
