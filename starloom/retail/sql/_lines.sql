-- The export with its dates parsed, its amounts in cents and the postal placeholder filled in.
SELECT *,
    CASE WHEN regexp_full_match(order_date, '\d\d?-\d\d?-\d{4}')
        THEN try_strptime(order_date, '%m-%d-%Y')::DATE END AS ordered_on,
    CASE WHEN regexp_full_match(ship_date, '\d\d?-\d\d?-\d{4}')
        THEN try_strptime(ship_date, '%m-%d-%Y')::DATE END AS shipped_on,
    coalesce(postal_code, 'N/A') AS postal,
    sales::VARCHAR::DECIMAL(18, 2) AS sales_cents,
    profit::VARCHAR::DECIMAL(18, 2) AS profit_cents,
    shipping_cost::VARCHAR::DECIMAL(18, 2) AS shipping_cents
FROM order_lines
