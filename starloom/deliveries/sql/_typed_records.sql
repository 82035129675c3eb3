WITH records AS (
    SELECT file_id, line_no, any_value(surplus) AS surplus,
        bool_or(value IS NOT NULL AND CASE
            WHEN column_name = 'Quantity' THEN whole IS NULL
            ELSE column_name IN ('Sales', 'Discount', 'Profit', 'Shipping Cost') AND number IS NULL
        END) AS bad_number,
        bool_or(date_text IS NOT NULL AND parsed IS NULL) AS bad_date,
        map_from_entries(list((column_name, {'text': value, 'whole': whole, 'number': number, 'day': parsed}))) AS f
    FROM {_cells} LEFT JOIN {_date_cells} USING (file_id, line_no, column_name)
    WHERE is_first
    GROUP BY ALL
)
SELECT * EXCLUDE (f),
    f['Order ID'].text AS order_id, f['Order Date'].day AS order_date, f['Ship Date'].day AS ship_date,
    f['Ship Mode'].text AS ship_mode, f['Order Priority'].text AS order_priority,
    f['Customer ID'].text AS customer_id, f['Customer Name'].text AS customer_name, f['Segment'].text AS segment,
    f['Product ID'].text AS product_id, f['Product Name'].text AS product_name,
    f['Category'].text AS category, f['Sub-Category'].text AS sub_category,
    f['Region'].text AS region, f['Country'].text AS country, f['State'].text AS state, f['City'].text AS city,
    f['Market'].text AS market, f['Postal Code'].text AS postal_code,
    f['Sales'].number AS sales, f['Quantity'].whole AS quantity, f['Discount'].number AS discount,
    f['Profit'].number AS profit, f['Shipping Cost'].number AS shipping_cost
FROM records
