SELECT row_number() OVER (ORDER BY row_id) AS id_producto, product_id AS producto_ID,
    product_name AS nombre, category AS categoria, sub_category AS subcategoria
FROM (FROM order_lines QUALIFY row_id = min(row_id) OVER (PARTITION BY product_id))
