SELECT event_id, ordered_on AS fecha_orden, shipped_on AS fecha_envio, product_key AS id_producto,
    customer_key AS id_cliente, detail_key AS id_detalle_orden, place_key AS id_ubicgeografica,
    order_id AS orden_id, sales AS monto_ventas, quantity AS cantidad,
    discount AS desceunto, profit AS ganancia, shipping_cost AS costo_envio
FROM {_matched_inserts}
