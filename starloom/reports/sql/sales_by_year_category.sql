SELECT year(ordered_on) AS order_year, categoria AS category, count(*) AS lines,
    sum(sales_cents)::DOUBLE AS total_sales, sum(profit_cents)::DOUBLE AS total_profit
FROM {_lines} JOIN {_products} ON producto_id IS NOT DISTINCT FROM product_id
GROUP BY order_year, categoria
