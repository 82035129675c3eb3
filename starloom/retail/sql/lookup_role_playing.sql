SELECT row_id, o.id_tiempo AS id_fecha_orden, s.id_tiempo AS id_fecha_envio
FROM {_lines}
LEFT JOIN stored_dates o ON o.fecha_completa = ordered_on
LEFT JOIN stored_dates s ON s.fecha_completa = shipped_on
