SELECT
    coalesce(o.id_tiempo, (SELECT max(id_tiempo) + 1 FROM stored_dates)) AS id_fecha_orden,
    coalesce(s.id_tiempo, (SELECT max(id_tiempo) + 1 FROM stored_dates)) AS id_fecha_envio,
    coalesce(p.id_producto, (SELECT max(id_producto) + 1 FROM stored_products)) AS id_producto,
    coalesce(c.id_cliente, (SELECT max(id_cliente) + 1 FROM stored_customers)) AS id_cliente,
    coalesce(d.id_detalle_orden, (SELECT max(id_detalle_orden) + 1 FROM stored_order_details)) AS id_detalle_orden,
    coalesce(g.id_ubicgeografica, (SELECT max(id_ubicgeografica) + 1 FROM stored_locations)) AS id_ubicgeografica,
    orden_id, monto_ventas, cantidad, desceunto, ganancia, costo_envio
FROM stored_facts f
LEFT JOIN stored_dates o ON o.id_tiempo = f.id_fecha_orden
LEFT JOIN stored_dates s ON s.id_tiempo = f.id_fecha_envio
LEFT JOIN stored_products p ON p.id_producto = f.id_producto
LEFT JOIN stored_customers c ON c.id_cliente = f.id_cliente
LEFT JOIN stored_order_details d ON d.id_detalle_orden = f.id_detalle_orden
LEFT JOIN stored_locations g ON g.id_ubicgeografica = f.id_ubicgeografica
