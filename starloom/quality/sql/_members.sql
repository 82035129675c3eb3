-- The members of all stored dimensions, with the fact's columns that may refer to them.
SELECT 'stored_products' AS table_name, ['id_producto'] AS key_columns, id_producto AS key, [producto_id] AS natural_key
FROM stored_products
UNION ALL SELECT 'stored_customers', ['id_cliente'], id_cliente, [cliente_id] FROM stored_customers
UNION ALL
SELECT 'stored_locations', ['id_ubicgeografica'], id_ubicgeografica,
    [region, pais, estado, ciudad, mercado, codigo_postal]
FROM stored_locations
UNION ALL SELECT 'stored_order_details', ['id_detalle_orden'], id_detalle_orden, [modo_envio, prioridad]
FROM stored_order_details
UNION ALL SELECT 'stored_dates', ['id_fecha_orden', 'id_fecha_envio'], id_tiempo, [fecha_completa::VARCHAR]
FROM stored_dates
