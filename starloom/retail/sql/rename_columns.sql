SELECT row_id, order_id AS orden_ID, sales AS monto_ventas, quantity AS cantidad,
    discount AS desceunto, profit AS ganancia, shipping_cost AS costo_envio
FROM order_lines
