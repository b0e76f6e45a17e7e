WITH RECURSIVE neighbours AS (
    SELECT p.terminal_id AS a, q.terminal_id AS b
    FROM terminal_profiles p, terminal_profiles q
    WHERE (p.x_terminal_id - q.x_terminal_id) * (p.x_terminal_id - q.x_terminal_id)
        + (p.y_terminal_id - q.y_terminal_id) * (p.y_terminal_id - q.y_terminal_id) < 1
),
cores AS (
    SELECT a FROM neighbours GROUP BY a HAVING count(*) >= 10
),
chains(a, origin) AS (
    SELECT a, a FROM cores
    UNION
    SELECT b, origin FROM chains JOIN cores USING (a) JOIN neighbours USING (a)
)
SELECT a AS terminal_id,
    CASE WHEN a IN (FROM cores) THEN 'core' WHEN count(origin) > 0 THEN 'border' ELSE 'noise' END
        AS point_kind,
    min(origin) AS district_id
FROM (SELECT DISTINCT a FROM neighbours) LEFT JOIN chains USING (a)
GROUP BY a
