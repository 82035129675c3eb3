WITH firsts AS (
    SELECT *,
        min(event_id) OVER (PARTITION BY product_id) AS first_product,
        min(event_id) OVER (PARTITION BY customer_id) AS first_customer,
        min(event_id) OVER (PARTITION BY ship_mode, order_priority) AS first_detail,
        min(event_id) OVER (
            PARTITION BY region, country, state, city, market, coalesce(postal_code, 'N/A')
        ) AS first_place
    FROM {_matched_inserts}
),
calendar AS (
    SELECT fecha_completa AS day, min(id_tiempo) AS id FROM stored_dates GROUP BY ALL
    UNION ALL
    SELECT day, (SELECT coalesce(max(id_tiempo), 0) FROM stored_dates) + row_number() OVER (ORDER BY day)
    FROM (SELECT unnest([ordered_on, shipped_on]) AS day FROM firsts EXCEPT SELECT fecha_completa FROM stored_dates)
    WHERE day IS NOT NULL
)
SELECT event_id, o.id AS id_fecha_orden, s.id AS id_fecha_envio,
    coalesce(product_key, (SELECT coalesce(max(id_producto), 0) FROM stored_products)
        + dense_rank() OVER (PARTITION BY product_key ORDER BY first_product)) AS id_producto,
    coalesce(customer_key, (SELECT coalesce(max(id_cliente), 0) FROM stored_customers)
        + dense_rank() OVER (PARTITION BY customer_key ORDER BY first_customer)) AS id_cliente,
    coalesce(detail_key, (SELECT coalesce(max(id_detalle_orden), 0) FROM stored_order_details)
        + dense_rank() OVER (PARTITION BY detail_key ORDER BY first_detail)) AS id_detalle_orden,
    coalesce(place_key, (SELECT coalesce(max(id_ubicgeografica), 0) FROM stored_locations)
        + dense_rank() OVER (PARTITION BY place_key ORDER BY first_place)) AS id_ubicgeografica,
    order_id AS orden_id, sales AS monto_ventas, quantity AS cantidad,
    discount AS desceunto, profit AS ganancia, shipping_cost AS costo_envio
FROM firsts
LEFT JOIN calendar o ON o.day = ordered_on
LEFT JOIN calendar s ON s.day = shipped_on
