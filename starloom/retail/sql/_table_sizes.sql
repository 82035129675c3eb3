SELECT 'd_producto' AS table_name, count(*) AS size FROM {_products}
UNION ALL SELECT 'd_cliente', count(*) FROM {_customers}
UNION ALL SELECT 'd_ubic_geo', count(*) FROM {_places}
UNION ALL SELECT 'd_detalle_orden', count(*) FROM (SELECT DISTINCT ship_mode, order_priority FROM order_lines)
UNION ALL SELECT 'd_tiempo', count(*) FROM {_days}
UNION ALL SELECT 'h_ventas', count(*) FROM order_lines
