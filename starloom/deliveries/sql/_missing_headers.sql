SELECT file_id, list_sort([
    name FOR name IN [
        'Order ID', 'Order Date', 'Ship Date', 'Ship Mode', 'Order Priority', 'Customer ID', 'Customer Name', 'Segment',
        'Product ID', 'Product Name', 'Category', 'Sub-Category', 'Region', 'Country', 'State', 'City', 'Market',
        'Postal Code', 'Sales', 'Quantity', 'Discount', 'Profit', 'Shipping Cost'
    ] IF NOT list_contains(coalesce(fields, []), name)
]) AS missing
FROM (SELECT DISTINCT file_id FROM export_records) LEFT JOIN (FROM {_records} WHERE line_no = 0) USING (file_id)
