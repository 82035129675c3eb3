-- One row per line and text column, nulls included.
FROM (SELECT * EXCLUDE (sales, quantity, discount, profit, shipping_cost) FROM order_lines)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
