WITH items AS (SELECT *, count(*) OVER (PARTITION BY item) AS orders FROM {_basket_items})
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
    count(*) / a.orders AS confidence,
    count(*) * (SELECT count(DISTINCT orden_id) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.orden_id = b.orden_id AND a.item < b.item
GROUP BY a.item, b.item, a.orders, b.orders
HAVING count(*) >= 2
