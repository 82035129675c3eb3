-- The stored keys that each lookup of each line finds.
SELECT row_id, ordered_on, shipped_on,
    array(SELECT id_tiempo FROM stored_dates WHERE fecha_completa = ordered_on) AS order_date,
    array(SELECT id_tiempo FROM stored_dates WHERE fecha_completa = shipped_on) AS ship_date,
    array(SELECT id_producto FROM stored_products WHERE producto_id IS NOT DISTINCT FROM product_id) AS product,
    array(SELECT id_cliente FROM stored_customers WHERE cliente_id IS NOT DISTINCT FROM customer_id) AS customer,
    array(SELECT id_detalle_orden FROM stored_order_details d WHERE {_same_detail}) AS order_detail,
    array(SELECT id_ubicgeografica FROM stored_locations g WHERE {_same_place}) AS geography
FROM {_lines} l
