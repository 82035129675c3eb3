SELECT customer_id, ordered_on AS day, arg_max(segment, row_id) AS segment
FROM {_lines}
WHERE customer_id IS NOT NULL AND segment IS NOT NULL AND ordered_on IS NOT NULL
GROUP BY ALL
