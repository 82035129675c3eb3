SELECT o.id_tiempo AS id_fecha_orden, s.id_tiempo AS id_fecha_envio, p.id_producto, c.id_cliente, d.id_detalle_orden,
    g.id_ubicgeografica AS id_ubicGeografica, order_id AS orden_ID, sales AS monto_ventas, quantity AS cantidad,
    discount AS desceunto, profit AS ganancia, shipping_cost AS costo_envio
FROM {_lines} l
LEFT JOIN stored_dates o ON o.fecha_completa = l.ordered_on
LEFT JOIN stored_dates s ON s.fecha_completa = l.shipped_on
LEFT JOIN stored_products p ON p.producto_id IS NOT DISTINCT FROM l.product_id
LEFT JOIN stored_customers c ON c.cliente_id IS NOT DISTINCT FROM l.customer_id
LEFT JOIN stored_order_details d ON {_same_detail}
LEFT JOIN stored_locations g ON {_same_place}
