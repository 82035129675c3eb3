SELECT row_id, version_key, ordered_on, sales, quantity, discount, profit, shipping_cost
FROM {_lines} l
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY customer_id, version_no) AS version_key FROM {_segment_versions}) v
    ON v.customer_id = l.customer_id AND valid_from <= ordered_on AND ordered_on < coalesce(valid_to, 'infinity')
