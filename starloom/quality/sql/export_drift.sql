WITH both_sides AS (
    SELECT true AS is_new, ship_mode, order_priority, segment, category, sub_category, market, country FROM order_lines
    UNION ALL
    SELECT false, modo_envio, prioridad, segmento, categoria, subcategoria, mercado, pais FROM {_facts}
),
labels AS (
    SELECT column_name, label, count(*) FILTER (NOT is_new) AS old, count(*) FILTER (is_new) AS new
    FROM both_sides UNPIVOT INCLUDE NULLS (label FOR column_name IN (COLUMNS(* EXCLUDE (is_new))))
    GROUP BY ALL
),
shifts AS (
    SELECT *, abs(new / sum(new) OVER in_column - old / sum(old) OVER in_column) AS shift
    FROM labels
    WINDOW in_column AS (PARTITION BY column_name)
)
SELECT column_name, count(*) FILTER (old = 0) AS appeared_labels, count(*) FILTER (new = 0) AS vanished_labels,
    first(label ORDER BY shift DESC, label NULLS FIRST) AS most_moved_label, sum(shift) / 2 AS drift
FROM shifts
GROUP BY column_name
