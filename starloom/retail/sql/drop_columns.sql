SELECT row_id, order_id, sales, quantity, discount, profit, shipping_cost FROM order_lines
