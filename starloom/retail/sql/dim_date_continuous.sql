WITH calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM {_days})
SELECT row_number() OVER (ORDER BY day) AS id_tiempo, day AS fecha_completa,
    year(day) AS anio, month(day) AS mes, day(day) AS dia, monthname(day) AS mes_nombre, quarter(day) AS quarter_no,
    isoyear(day) AS iso_year, week(day) AS iso_week, isodow(day) AS iso_weekday,
    coalesce(o.lines, 0) AS lines_ordered, coalesce(s.lines, 0) AS lines_shipped
FROM calendar
LEFT JOIN (SELECT ordered_on, count(*) AS lines FROM {_lines} GROUP BY ALL) o ON ordered_on = day
LEFT JOIN (SELECT shipped_on, count(*) AS lines FROM {_lines} GROUP BY ALL) s ON shipped_on = day
