WITH totals AS (
    SELECT row_id, customer_id, product_id, ordered_on, quantity,
        sum(greatest(quantity, 0)) OVER so_far AS sold, sum(greatest(-quantity, 0)) OVER so_far AS returned
    FROM {_lines}
    WHERE quantity <> 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL AND ordered_on IS NOT NULL
    WINDOW so_far AS (PARTITION BY customer_id, product_id ORDER BY ordered_on, row_id)
),
covered AS (
    SELECT *, returned - greatest(max(returned - sold) OVER so_far, 0) AS taken
    FROM totals
    WINDOW so_far AS (PARTITION BY customer_id, product_id ORDER BY ordered_on, row_id)
),
spans AS (
    SELECT *, lag(taken, 1, 0) OVER (PARTITION BY customer_id, product_id ORDER BY ordered_on, row_id) AS taken_before
    FROM covered
),
matches AS (
    SELECT r.row_id AS return_row_id, s.row_id AS sale_row_id,
        (least(r.taken, s.sold) - greatest(r.taken_before, s.sold - s.quantity))::BIGINT AS units,
        r.ordered_on - s.ordered_on AS days_held
    FROM spans r JOIN spans s USING (customer_id, product_id)
    WHERE r.quantity < 0 AND s.quantity > 0 AND units > 0
)
FROM matches
UNION ALL
SELECT row_id, NULL, (-quantity - coalesce(sum(units), 0))::BIGINT AS uncovered, NULL
FROM order_lines LEFT JOIN matches ON return_row_id = row_id
WHERE quantity < 0
GROUP BY row_id, quantity
HAVING uncovered > 0
