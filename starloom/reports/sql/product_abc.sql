SELECT id_producto, sales::DOUBLE AS total_sales, rank_no, through::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN through - sales < 0.8 * total THEN 'A' WHEN through - sales < 0.95 * total THEN 'B'
        ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER by_sales AS rank_no, sum(sales) OVER by_sales AS through, sum(sales) OVER () AS total
    FROM (SELECT id_producto, sum(sales_cents) AS sales FROM {_facts} WHERE id_producto IS NOT NULL GROUP BY ALL)
    WHERE sales > 0
    WINDOW by_sales AS (ORDER BY sales DESC, id_producto)
)
