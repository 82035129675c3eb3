SELECT file_id, line_no,
    f['Order ID'] AS order_id, f['Order Date'] AS order_date, f['Ship Date'] AS ship_date,
    f['Ship Mode'] AS ship_mode, f['Order Priority'] AS order_priority,
    f['Customer ID'] AS customer_id, f['Customer Name'] AS customer_name, f['Segment'] AS segment,
    f['Product ID'] AS product_id, f['Product Name'] AS product_name,
    f['Category'] AS category, f['Sub-Category'] AS sub_category,
    f['Region'] AS region, f['Country'] AS country, f['State'] AS state, f['City'] AS city,
    f['Market'] AS market, f['Postal Code'] AS postal_code,
    f['Sales'] AS sales, f['Quantity'] AS quantity, f['Discount'] AS discount,
    f['Profit'] AS profit, f['Shipping Cost'] AS shipping_cost
FROM (
    SELECT file_id, line_no, map_from_entries(list((column_name, nullif(token, '')))) AS f
    FROM {_cells}
    WHERE is_first
    GROUP BY ALL
)
