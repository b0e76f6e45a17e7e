SELECT customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY squared, terminal_id))::INTEGER
        AS rank_no,
    terminal_id, sqrt(squared) AS distance
FROM distances
WHERE squared IS NOT NULL
QUALIFY rank_no <= 3
