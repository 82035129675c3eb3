WITH yearly AS (
    SELECT categoria, id_producto, anio, sum(sales_cents) AS sales, sum(cantidad) AS units
    FROM {_facts}
    WHERE anio IS NOT NULL AND monto_ventas IS NOT NULL AND cantidad IS NOT NULL
    GROUP BY ALL
),
products AS (
    SELECT coalesce(a.categoria, b.categoria) AS categoria, coalesce(a.anio, b.anio + 1) AS anio,
        a.sales, b.sales AS before, coalesce(a.sales, 0) - coalesce(b.sales, 0) AS change,
        coalesce(a.units > 0, false) AS sells, coalesce(b.units > 0, false) AS sold,
        (a.units - b.units) * b.sales::DOUBLE / b.units AS volume
    FROM yearly a FULL JOIN yearly b ON a.id_producto IS NOT DISTINCT FROM b.id_producto AND a.anio = b.anio + 1
)
SELECT categoria, anio, sum(before)::DOUBLE AS prior_sales,
    sum(if(sells AND sold, volume, 0)) AS volume_effect,
    sum(if(sells AND sold, change - volume, 0)) AS price_effect,
    sum(if(sells AND NOT sold, change, 0))::DOUBLE AS new_products,
    sum(if(NOT sells, change, 0))::DOUBLE AS lost_products,
    sum(sales)::DOUBLE AS total_sales
FROM products
GROUP BY categoria, anio
HAVING prior_sales IS NOT NULL AND total_sales IS NOT NULL
