SELECT row_no, customer_id, terminal_id
FROM (SELECT row_number() OVER (ORDER BY customer_id) AS row_no, customer_id FROM customer_profiles)
JOIN (SELECT row_number() OVER (ORDER BY terminal_id) AS row_no, terminal_id FROM terminal_profiles)
    USING (row_no)
