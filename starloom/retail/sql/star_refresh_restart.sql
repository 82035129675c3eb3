SELECT table_name, rows_after_stop, size AS rows_after_restart
FROM {_table_sizes}
JOIN (
    SELECT 'd_producto' AS table_name, count(*) AS rows_after_stop FROM stored_products
    UNION ALL SELECT 'd_cliente', count(*) FROM stored_customers
    UNION ALL SELECT 'd_ubic_geo', count(*) FROM stored_locations
    UNION ALL SELECT 'd_detalle_orden', count(*) FROM stored_order_details
    UNION ALL SELECT 'd_tiempo', count(*) FROM stored_dates
    UNION ALL SELECT 'h_ventas', count(*) FROM stored_facts
) USING (table_name)
