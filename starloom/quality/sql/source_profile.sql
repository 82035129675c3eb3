SELECT column_name, count(*) - count(value) AS null_values, count(DISTINCT value) AS distinct_values,
    min(length(value)) AS min_length, max(length(value)) AS max_length,
    NULL::DOUBLE AS min_number, NULL::DOUBLE AS max_number
FROM {_text_values}
GROUP BY ALL
UNION ALL
SELECT column_name, count(*) - count(value), count(DISTINCT value), NULL, NULL, min(value), max(value)
FROM order_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (sales, quantity, discount, profit, shipping_cost))
GROUP BY column_name
