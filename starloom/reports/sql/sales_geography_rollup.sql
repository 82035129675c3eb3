SELECT (4 - bit_count(grouping(mercado, pais, estado, ciudad)))::BIGINT AS depth, mercado, pais, estado, ciudad,
    count(*) AS lines, count(DISTINCT id_cliente) AS customers, sum(sales_cents)::DOUBLE AS total_sales
FROM {_facts}
GROUP BY ROLLUP (mercado, pais, estado, ciudad)
HAVING count(*) > 0
