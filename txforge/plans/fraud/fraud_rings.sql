WITH RECURSIVE nodes AS (
    SELECT DISTINCT {'kind': kind, 'id': entity_id} AS node FROM marks
),
links AS (
    SELECT DISTINCT {'kind': 'customer', 'id': customer_id} AS a,
        {'kind': 'terminal', 'id': terminal_id} AS b
    FROM rule_hits
    QUALIFY (customer_hit OR terminal_hit)
        AND 20 * count(*) OVER (PARTITION BY terminal_id) <= count(*) OVER ()
),
edges AS (
    SELECT a, b FROM (FROM links UNION SELECT b, a FROM links)
    SEMI JOIN nodes p ON p.node = a
    SEMI JOIN nodes q ON q.node = b
),
paths(node, origin) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT b, origin FROM paths JOIN edges ON a = node
)
SELECT node.kind, node.id AS entity_id, min(origin).kind AS ring_kind, min(origin).id AS ring_id,
    count(*) AS ring_size
FROM paths
GROUP BY node
