SELECT DISTINCT *,
    CASE WHEN regexp_full_match(order_date, '\d\d?-\d\d?-\d{4}')
        THEN try_strptime(order_date, '%m-%d-%Y')::DATE END AS ordered_on,
    CASE WHEN regexp_full_match(ship_date, '\d\d?-\d\d?-\d{4}')
        THEN try_strptime(ship_date, '%m-%d-%Y')::DATE END AS shipped_on
FROM order_feed
WHERE op = 'insert'
