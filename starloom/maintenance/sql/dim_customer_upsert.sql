WITH latest AS (
    SELECT *, min(row_id) OVER (PARTITION BY customer_id) AS first_row_id
    FROM order_lines
    QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id)
)
SELECT id_cliente, cliente_id,
    if(row_id IS NULL, s.nombre, customer_name) AS nombre, if(row_id IS NULL, s.segmento, segment) AS segmento,
    if(row_id IS NOT NULL AND (s.nombre IS DISTINCT FROM customer_name OR s.segmento IS DISTINCT FROM segment),
        'updated', 'unchanged') AS action
FROM stored_customers s LEFT JOIN latest ON cliente_id IS NOT DISTINCT FROM customer_id
UNION ALL
SELECT (SELECT coalesce(max(id_cliente), 0) FROM stored_customers) + row_number() OVER (ORDER BY first_row_id),
    customer_id, customer_name, segment, 'inserted'
FROM latest ANTI JOIN stored_customers ON cliente_id IS NOT DISTINCT FROM customer_id
