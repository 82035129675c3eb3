WITH active AS (
    SELECT id_cliente, month, count(*) AS size, sum(coalesce(sales_cents, 0)) AS sales
    FROM {_customer_facts}
    GROUP BY ALL
)
SELECT id_cliente, month_start, sum(if(month = month_start, size, 0))::BIGINT AS lines,
    sum(if(month = month_start, sales, 0))::DOUBLE AS month_sales, sum(sales)::DOUBLE AS sales_to_date
FROM active
JOIN (SELECT DISTINCT date_trunc('month', fecha_completa)::DATE AS month_start FROM stored_dates)
    ON month <= month_start
GROUP BY ALL
