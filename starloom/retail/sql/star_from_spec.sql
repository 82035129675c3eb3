SELECT o_orderkey,
    dense_rank() OVER (ORDER BY first_customer) AS customer_key,
    dense_rank() OVER (ORDER BY first_status) AS status_key,
    CASE WHEN o_orderdate IS NOT NULL THEN dense_rank() OVER (ORDER BY o_orderdate::DATE NULLS LAST) END AS date_key,
    o_totalprice
FROM (
    SELECT *,
        min(o_orderkey) OVER (PARTITION BY o_custkey) AS first_customer,
        min(o_orderkey) OVER (PARTITION BY o_orderstatus, o_orderpriority) AS first_status
    FROM orders
)
