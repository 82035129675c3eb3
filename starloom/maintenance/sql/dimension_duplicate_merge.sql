WITH days AS (SELECT id_tiempo AS id, min(id_tiempo) OVER (PARTITION BY fecha_completa) AS kept FROM stored_dates),
products AS (SELECT id_producto AS id, min(id_producto) OVER (PARTITION BY producto_id) AS kept FROM stored_products),
customers AS (SELECT id_cliente AS id, min(id_cliente) OVER (PARTITION BY cliente_id) AS kept FROM stored_customers),
details AS (
    SELECT id_detalle_orden AS id, min(id_detalle_orden) OVER (PARTITION BY modo_envio, prioridad) AS kept
    FROM stored_order_details
),
places AS (
    SELECT id_ubicgeografica AS id,
        min(id_ubicgeografica) OVER (PARTITION BY region, pais, estado, ciudad, mercado, codigo_postal) AS kept
    FROM stored_locations
)
SELECT f.* REPLACE (
    coalesce(o.kept, id_fecha_orden) AS id_fecha_orden, coalesce(s.kept, id_fecha_envio) AS id_fecha_envio,
    coalesce(p.kept, id_producto) AS id_producto, coalesce(c.kept, id_cliente) AS id_cliente,
    coalesce(d.kept, id_detalle_orden) AS id_detalle_orden, coalesce(g.kept, id_ubicgeografica) AS id_ubicgeografica
)
FROM stored_facts f
LEFT JOIN days o ON o.id = id_fecha_orden
LEFT JOIN days s ON s.id = id_fecha_envio
LEFT JOIN products p ON p.id = id_producto
LEFT JOIN customers c ON c.id = id_cliente
LEFT JOIN details d ON d.id = id_detalle_orden
LEFT JOIN places g ON g.id = id_ubicgeografica
