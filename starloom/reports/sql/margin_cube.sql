SELECT grouping(segmento, categoria, desceunto)::BIGINT AS rolled_up, segmento, categoria, desceunto, count(*) AS lines,
    sum(sales_cents)::DOUBLE AS total_sales, sum(profit_cents)::DOUBLE AS total_profit,
    total_profit / nullif(total_sales, 0) AS margin
FROM {_facts}
WHERE monto_ventas IS NOT NULL AND ganancia IS NOT NULL
GROUP BY CUBE (segmento, categoria, desceunto)
HAVING count(*) > 0
