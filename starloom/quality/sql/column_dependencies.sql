WITH combinations AS (
    SELECT k.column_name AS key_column, d.column_name AS dependent_column, k.value AS key, d.value, count(*) AS size
    FROM {_text_values} k JOIN {_text_values} d ON k.row_id = d.row_id AND k.column_name <> d.column_name
    WHERE k.column_name IN ('order_id', 'customer_id', 'product_id', 'city', 'postal_code') AND k.value IS NOT NULL
    GROUP BY ALL
)
SELECT key_column, dependent_column, sum(size)::BIGINT AS lines, count(*) FILTER (variety > 1) AS conflicting_keys,
    sum(largest)::BIGINT AS agreeing_lines, sum(largest) / sum(size) AS strength
FROM (
    SELECT key_column, dependent_column, key, sum(size) AS size, max(size) AS largest, count(*) AS variety
    FROM combinations
    GROUP BY ALL
)
GROUP BY ALL
