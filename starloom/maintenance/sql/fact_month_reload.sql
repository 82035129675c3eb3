SELECT coalesce(strftime(ordered_on, '%Y-%m'), 'unknown') AS order_month, origin, count(*) AS lines,
    sum(sales) AS total_sales
FROM (
    SELECT 'export' AS origin, ordered_on, sales FROM {_lines}
    UNION ALL SELECT 'stored', ordered_on, monto_ventas FROM {_facts}
)
GROUP BY order_month, origin
QUALIFY origin = min(origin) OVER (PARTITION BY order_month)
