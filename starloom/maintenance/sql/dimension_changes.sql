WITH stored (dimension_name, old_key, id, description) AS (
    SELECT 'product', id_producto, producto_id, [nombre, categoria, subcategoria] FROM stored_products
    UNION ALL SELECT 'customer', id_cliente, cliente_id, [nombre, segmento] FROM stored_customers
),
fresh (dimension_name, new_key, id, description) AS (
    SELECT 'product', id_producto, producto_id, [nombre, categoria, subcategoria] FROM {_products}
    UNION ALL SELECT 'customer', id_cliente, cliente_id, [nombre, segmento] FROM {_customers}
)
SELECT coalesce(s.dimension_name, f.dimension_name) AS dimension_name, old_key, new_key,
    coalesce(s.id, f.id) AS business_key,
    CASE
        WHEN old_key IS NULL THEN 'added'
        WHEN new_key IS NULL THEN 'removed'
        WHEN s.description IS DISTINCT FROM f.description THEN 'changed'
        ELSE 'same'
    END AS change_kind
FROM stored s FULL JOIN fresh f ON s.dimension_name = f.dimension_name AND s.id IS NOT DISTINCT FROM f.id
