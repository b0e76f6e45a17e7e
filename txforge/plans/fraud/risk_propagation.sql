WITH RECURSIVE pairs AS (
    SELECT {'kind': 'customer', 'id': customer_id} AS a,
        {'kind': 'terminal', 'id': terminal_id} AS b,
        count(*) AS weight
    FROM card_transactions WHERE customer_id IS NOT NULL AND terminal_id IS NOT NULL GROUP BY ALL
),
edges AS (
    SELECT a, b, weight / sum(weight) OVER (PARTITION BY a) AS share
    FROM (FROM pairs UNION ALL SELECT b, a, weight FROM pairs)
),
nodes AS (
    SELECT node, if(is_seed, 1 / count(*) FILTER (is_seed) OVER (), 0) AS s
    FROM (
        SELECT DISTINCT a AS node,
            a.kind = 'customer'
                AND EXISTS (FROM compromised_customers WHERE a.id IN (cust_1, cust_2)) AS is_seed
        FROM edges
    )
),
risks(step, node, risk) AS (
    SELECT 0, node, s FROM nodes
    UNION ALL
    SELECT step + 1, b, 0.15 * s + 0.85 * sum(risk * share)
    FROM risks r JOIN edges ON a = r.node JOIN nodes n ON n.node = b
    WHERE step < 20
    GROUP BY step, b, s
)
SELECT node.kind, node.id AS entity_id, risk FROM risks WHERE step = 20
