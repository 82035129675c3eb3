SELECT row_number() OVER (ORDER BY min(row_id)) AS id_detalle_orden, ship_mode AS modo_envio,
    order_priority AS prioridad
FROM order_lines
GROUP BY ship_mode, order_priority
