SELECT customer_id, row_number() OVER in_time AS version_no, segment,
    day AS valid_from, lead(day) OVER in_time AS valid_to
FROM (FROM {_observations} QUALIFY segment IS DISTINCT FROM lag(segment) OVER (PARTITION BY customer_id ORDER BY day))
WINDOW in_time AS (PARTITION BY customer_id ORDER BY day)
