SELECT
    CASE WHEN regexp_full_match(order_date, '\d\d?-\d\d?-\d{4}')
        THEN date_trunc('month', try_strptime(order_date, '%m-%d-%Y'))::DATE
    END AS order_month,
    category, count(*) AS lines, coalesce(sum(sales::VARCHAR::DECIMAL(18, 2)), 0)::DOUBLE AS total_sales
FROM {_current_lines}
GROUP BY ALL
