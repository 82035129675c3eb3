WITH months AS (
    SELECT subcategoria, date_trunc('month', ordered_on)::DATE AS month_start, sum(coalesce(sales_cents, 0)) AS sales
    FROM {_facts}
    WHERE ordered_on IS NOT NULL
    GROUP BY ALL
)
SELECT m.subcategoria, m.month_start, m.sales::DOUBLE AS month_sales,
    (sum(e.sales) FILTER (year(e.month_start) = year(m.month_start)))::DOUBLE AS ytd_sales,
    (sum(e.sales) FILTER (date_diff('month', e.month_start, m.month_start) < 3))::DOUBLE AS trailing_sales,
    (sum(e.sales) FILTER (date_diff('month', e.month_start, m.month_start) = 12))::DOUBLE AS prior_year_sales,
    CASE WHEN prior_year_sales > 0 THEN (m.sales - prior_year_sales) / prior_year_sales END AS growth
FROM months m JOIN months e ON e.subcategoria IS NOT DISTINCT FROM m.subcategoria AND e.month_start <= m.month_start
GROUP BY m.subcategoria, m.month_start, m.sales
