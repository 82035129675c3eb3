SELECT order_id, first(customer_id ORDER BY row_id) AS customer_id, min(ordered_on) AS ordered_on,
    min(shipped_on) AS first_shipped_on,
    CASE WHEN bool_and(shipped_on IS NOT NULL) THEN max(shipped_on) END AS completed_on,
    count(*) AS lines, count(DISTINCT product_id) AS products, sum(sales_cents)::DOUBLE AS total_sales,
    sum(profit_cents)::DOUBLE AS total_profit, sum(shipping_cents)::DOUBLE AS total_shipping_cost
FROM {_lines}
WHERE order_id IS NOT NULL
GROUP BY order_id
