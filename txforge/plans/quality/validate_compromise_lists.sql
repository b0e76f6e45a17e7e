WITH known AS (
    SELECT 'terminal' AS kind, terminal_id AS id FROM terminal_profiles
    UNION ALL
    SELECT 'customer', customer_id FROM customer_profiles
)
SELECT e.*,
    list_filter([
        CASE WHEN start_day IS NULL THEN 'missing_day' END,
        CASE WHEN id_1 IS NULL OR id_2 IS NULL THEN 'missing_id' END,
        CASE WHEN n_copies > 1 THEN 'repeated' END,
        CASE WHEN id_1 = id_2 THEN 'same_id' END,
        CASE WHEN id_1 IS DISTINCT FROM a.id OR id_2 IS DISTINCT FROM b.id THEN 'unknown_id' END
    ], lambda fault: fault IS NOT NULL) AS faults
FROM (SELECT kind, id_1, id_2, start_day, count(*) AS n_copies FROM entries GROUP BY ALL) e
LEFT JOIN known a ON a.kind = e.kind AND a.id = e.id_1
LEFT JOIN known b ON b.kind = e.kind AND b.id = e.id_2
WHERE len(faults) > 0
