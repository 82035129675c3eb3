SELECT row_id, ordered_on AS fecha_completa, monthname(ordered_on) AS mes_nombre FROM {_lines}
