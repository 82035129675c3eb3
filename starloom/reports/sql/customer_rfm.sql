SELECT *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER () AS m_score
FROM (
    SELECT id_cliente, max(max(ordered_on)) OVER () - max(ordered_on) AS recency_days,
        count(DISTINCT orden_id) AS order_count, sum(coalesce(sales_cents, 0))::DOUBLE AS total_sales
    FROM {_customer_facts}
    GROUP BY id_cliente
)
