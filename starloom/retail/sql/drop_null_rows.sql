SELECT row_id, order_date, ship_date FROM order_lines WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
