SELECT column_name AS attribute_name, business_key, kept_value, count(DISTINCT [value]) AS distinct_values,
    count(*) AS lines, count(*) FILTER (value IS DISTINCT FROM kept_value) AS overruled_lines
FROM (
    SELECT column_name, value, if(column_name IN ('customer_name', 'segment'), customer_id, product_id) AS business_key,
        first_value(value) OVER (PARTITION BY column_name, business_key ORDER BY row_id) AS kept_value
    FROM order_lines
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (product_name, category, sub_category, customer_name, segment))
)
GROUP BY ALL
HAVING distinct_values > 1
