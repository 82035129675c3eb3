-- The stored facts with the attributes of all their dimensions, and their amounts in cents.
SELECT f.*, o.fecha_completa AS ordered_on, o.anio, o.mes, s.fecha_completa AS shipped_on,
    p.producto_id, p.nombre AS product_name, p.categoria, p.subcategoria,
    c.cliente_id, c.nombre AS customer_name, c.segmento,
    d.* EXCLUDE (id_detalle_orden), g.* EXCLUDE (id_ubicgeografica),
    monto_ventas::VARCHAR::DECIMAL(18, 2) AS sales_cents, ganancia::VARCHAR::DECIMAL(18, 2) AS profit_cents
FROM stored_facts f
LEFT JOIN stored_dates o ON o.id_tiempo = f.id_fecha_orden
LEFT JOIN stored_dates s ON s.id_tiempo = f.id_fecha_envio
LEFT JOIN stored_products p ON p.id_producto = f.id_producto
LEFT JOIN stored_customers c ON c.id_cliente = f.id_cliente
LEFT JOIN stored_order_details d ON d.id_detalle_orden = f.id_detalle_orden
LEFT JOIN stored_locations g ON g.id_ubicgeografica = f.id_ubicgeografica
