SELECT customer_id, terminal_id, sqrt(squared) AS distance FROM reach
