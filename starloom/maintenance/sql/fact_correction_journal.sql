WITH states AS (
    SELECT DISTINCT * EXCLUDE (sent_at) FROM order_feed WHERE op IN ('insert', 'update', 'delete')
    UNION ALL BY NAME
    SELECT *, 'opening' AS op FROM order_lines
),
existing AS (
    SELECT *, lead(event_id) OVER line AS ended_by, lead(changed_at) OVER line AS ended_at
    FROM states
    WINDOW line AS (PARTITION BY row_id ORDER BY changed_at NULLS FIRST, event_id)
    QUALIFY op <> 'delete'
),
entries AS (
    SELECT *, event_id AS cause, 'booking' AS entry_kind, changed_at AS posted_at, 1 AS factor FROM existing
    UNION ALL
    SELECT *, ended_by, 'reversal', ended_at, -1 FROM existing
)
SELECT cause AS event_id, entry_kind, row_id, posted_at::DATE AS posted_on,
    order_id, order_date, ship_date, ship_mode, order_priority, customer_id, customer_name, segment,
    product_id, product_name, category, sub_category, region, country, state, city, market, postal_code,
    factor * sales AS sales, factor * quantity AS quantity, discount, factor * profit AS profit,
    factor * shipping_cost AS shipping_cost
FROM entries
WHERE cause IS NOT NULL
