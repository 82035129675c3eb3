WITH source AS (
    SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS row_id
    FROM {_typed_records}
    WHERE file_id IN (SELECT file_id FROM {_file_checks} WHERE accepted)
),
calendar AS (
    SELECT day, row_number() OVER (ORDER BY day) AS id
    FROM (SELECT DISTINCT unnest([order_date, ship_date]) AS day FROM source)
    WHERE day IS NOT NULL
),
firsts AS (
    SELECT *,
        min(row_id) OVER (PARTITION BY product_id) AS first_product,
        min(row_id) OVER (PARTITION BY customer_id) AS first_customer,
        min(row_id) OVER (PARTITION BY ship_mode, order_priority) AS first_detail,
        min(row_id) OVER (PARTITION BY region, country, state, city, market, postal_code) AS first_place
    FROM source
)
SELECT o.id AS id_fecha_orden, s.id AS id_fecha_envio,
    dense_rank() OVER (ORDER BY first_product) AS id_producto,
    dense_rank() OVER (ORDER BY first_customer) AS id_cliente,
    dense_rank() OVER (ORDER BY first_detail) AS id_detalle_orden,
    dense_rank() OVER (ORDER BY first_place) AS id_ubicGeografica,
    order_id AS orden_ID, sales AS monto_ventas, quantity AS cantidad,
    discount AS desceunto, profit AS ganancia, shipping_cost AS costo_envio
FROM firsts
LEFT JOIN calendar o ON o.day = order_date
LEFT JOIN calendar s ON s.day = ship_date
