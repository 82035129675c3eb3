WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, nullif(customer_name, '') AS name FROM order_lines WHERE customer_id IS NOT NULL
),
reachable (customer_id, other) AS (
    SELECT customer_id, customer_id FROM uses
    UNION
    SELECT r.customer_id, b.customer_id FROM reachable r JOIN uses a ON a.customer_id = r.other JOIN uses b USING (name)
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
