SELECT orden_id AS order_id, ordered_on AS order_date, shipped_on AS ship_date,
    modo_envio AS ship_mode, prioridad AS order_priority, cliente_id AS customer_id, customer_name, segmento AS segment,
    producto_id AS product_id, product_name, categoria AS category, subcategoria AS sub_category,
    region, pais AS country, estado AS state, ciudad AS city, mercado AS market,
    nullif(codigo_postal, 'N/A') AS postal_code,
    monto_ventas AS sales, cantidad AS quantity, desceunto AS discount, ganancia AS profit, costo_envio AS shipping_cost
FROM {_facts}
