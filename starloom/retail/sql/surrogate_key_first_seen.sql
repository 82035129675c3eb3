SELECT row_number() OVER (ORDER BY min(row_id)) AS order_key, order_id FROM order_lines GROUP BY order_id
