SELECT row_id, o.segment AS segment_at_shipping, o.day AS observed_on
FROM {_lines} l
LEFT JOIN {_observations} o ON o.customer_id = l.customer_id AND o.day <= l.shipped_on
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY o.day DESC) = 1
