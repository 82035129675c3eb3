SELECT changed_at::DATE AS booked_on, market, count(*) AS lines,
    sum(sales::VARCHAR::DECIMAL(18, 2))::DOUBLE AS total_sales,
    sum(profit::VARCHAR::DECIMAL(18, 2))::DOUBLE AS total_profit
FROM {_inserts}
GROUP BY ALL
