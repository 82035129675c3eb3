SELECT row_id, ordered_on AS fecha_completa, year(ordered_on) AS anio, month(ordered_on) AS mes, day(ordered_on) AS dia
FROM {_lines}
