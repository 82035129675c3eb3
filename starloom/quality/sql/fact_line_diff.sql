SELECT * EXCLUDE (side), count(*) FILTER (side = 'export') AS export_lines,
    count(*) FILTER (side = 'stored') AS stored_lines
FROM (
    SELECT 'export' AS side, order_id, product_id, customer_id, quantity, sales FROM order_lines
    UNION ALL SELECT 'stored', orden_id, producto_id, cliente_id, cantidad, monto_ventas FROM {_facts}
)
GROUP BY ALL
HAVING export_lines <> stored_lines
