WITH products AS (
    SELECT s.id_producto AS old_key, f.id_producto AS new_key
    FROM stored_products s JOIN {_products} f ON s.producto_id IS NOT DISTINCT FROM f.producto_id
),
customers AS (
    SELECT s.id_cliente AS old_key, f.id_cliente AS new_key
    FROM stored_customers s JOIN {_customers} f ON s.cliente_id IS NOT DISTINCT FROM f.cliente_id
)
SELECT f.* REPLACE (p.new_key AS id_producto, c.new_key AS id_cliente)
FROM stored_facts f
LEFT JOIN products p ON p.old_key = id_producto
LEFT JOIN customers c ON c.old_key = id_cliente
