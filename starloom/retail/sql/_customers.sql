SELECT row_number() OVER (ORDER BY row_id) AS id_cliente, customer_id AS cliente_ID,
    customer_name AS nombre, segment AS segmento
FROM (FROM order_lines QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id))
