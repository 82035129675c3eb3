SELECT row_id, coalesce(postal_code, 'N/A') AS postal_code FROM order_lines
