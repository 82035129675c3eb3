SELECT id_producto, producto_id AS producto_ID FROM stored_products
