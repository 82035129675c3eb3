SELECT row_id, 'order_date' AS date_role, order_date AS date_text FROM order_lines
UNION ALL SELECT row_id, 'ship_date', ship_date FROM order_lines
