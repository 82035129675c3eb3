SELECT mercado, anio,
    row_number() OVER (PARTITION BY mercado, anio ORDER BY sum(sales_cents) DESC, id_producto) AS rank_no,
    id_producto, producto_id, product_name AS nombre, sum(sales_cents)::DOUBLE AS total_sales
FROM {_facts}
WHERE id_producto IS NOT NULL AND monto_ventas IS NOT NULL
GROUP BY mercado, anio, id_producto, producto_id, product_name
QUALIFY rank_no <= 10
