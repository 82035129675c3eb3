SELECT row_id, id_producto, id_cliente
FROM order_lines
LEFT JOIN stored_products ON producto_id IS NOT DISTINCT FROM product_id
LEFT JOIN stored_customers ON cliente_id IS NOT DISTINCT FROM customer_id
