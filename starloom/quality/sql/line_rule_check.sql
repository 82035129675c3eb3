SELECT row_id, rule_name
FROM (
    SELECT row_id,
        order_id IS NULL OR customer_id IS NULL OR product_id IS NULL AS missing_key,
        ordered_on IS NULL OR (ship_date IS NOT NULL AND shipped_on IS NULL) AS bad_date,
        shipped_on < ordered_on AS ships_before_order,
        list_count([sales, quantity, discount, profit, shipping_cost]) < 5 AS missing_measure,
        quantity <= 0 AS quantity_not_positive,
        discount < 0 OR discount > 1 AS discount_out_of_range
    FROM {_lines}
)
UNPIVOT (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (row_id))))
WHERE is_broken
