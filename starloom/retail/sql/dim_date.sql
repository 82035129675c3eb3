SELECT row_number() OVER (ORDER BY day) AS id_tiempo, day AS fecha_completa,
    year(day) AS anio, month(day) AS mes, day(day) AS dia, monthname(day) AS mes_nombre
FROM {_days}
