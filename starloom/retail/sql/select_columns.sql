SELECT row_id, product_id, product_name, category, sub_category FROM order_lines
