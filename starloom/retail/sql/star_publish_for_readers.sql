WITH stored(table_name, size) AS (
    SELECT 'd_producto', count(*) FROM stored_products
    UNION ALL SELECT 'd_cliente', count(*) FROM stored_customers
    UNION ALL SELECT 'd_ubic_geo', count(*) FROM stored_locations
    UNION ALL SELECT 'd_detalle_orden', count(*) FROM stored_order_details
    UNION ALL SELECT 'd_tiempo', count(*) FROM stored_dates
    UNION ALL SELECT 'h_ventas', count(*) FROM stored_facts
)
SELECT load_no::BIGINT AS load_no, table_name, 'current/' || table_name AS table_path, size AS visible_rows
FROM (SELECT 1 AS load_no, * FROM stored UNION ALL SELECT 2, * FROM {_table_sizes})
