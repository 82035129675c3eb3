-- The feed's new lines with the lowest stored key that each lookup finds.
SELECT l.*,
    (SELECT min(id_producto) FROM stored_products WHERE producto_id IS NOT DISTINCT FROM l.product_id) AS product_key,
    (SELECT min(id_cliente) FROM stored_customers WHERE cliente_id IS NOT DISTINCT FROM l.customer_id) AS customer_key,
    (SELECT min(id_detalle_orden) FROM stored_order_details d WHERE {_same_detail}) AS detail_key,
    (SELECT min(id_ubicgeografica) FROM stored_locations g WHERE {_same_place}) AS place_key
FROM {_inserts} l
