WITH latest AS (
    SELECT *, [product_name, category, sub_category] AS description,
        min(row_id) OVER (PARTITION BY product_id) AS first_row_id
    FROM order_lines
    QUALIFY row_id = max(row_id) OVER (PARTITION BY product_id)
)
SELECT s.*, NULL::DATE AS valid_from,
    CASE WHEN row_id IS NOT NULL AND description IS DISTINCT FROM [nombre, categoria, subcategoria]
        THEN DATE '2024-01-01'
    END AS valid_to,
    valid_to IS NULL AS is_current
FROM stored_products s LEFT JOIN latest ON producto_id IS NOT DISTINCT FROM product_id
UNION ALL
SELECT (SELECT coalesce(max(id_producto), 0) FROM stored_products) + row_number() OVER (ORDER BY first_row_id),
    product_id, product_name, category, sub_category, DATE '2024-01-01', NULL, true
FROM latest
ANTI JOIN stored_products
    ON producto_id IS NOT DISTINCT FROM product_id
        AND description IS NOT DISTINCT FROM [nombre, categoria, subcategoria]
