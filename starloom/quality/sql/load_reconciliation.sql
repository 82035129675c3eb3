SELECT coalesce(e.ordered_on, s.ordered_on) AS ordered_on,
    coalesce(e.lines, 0) AS export_lines, coalesce(s.lines, 0) AS stored_lines,
    coalesce(e.sales, 0)::DOUBLE AS export_sales, coalesce(s.sales, 0)::DOUBLE AS stored_sales,
    export_lines = stored_lines AND export_sales = stored_sales AS balanced
FROM (SELECT ordered_on, count(*) AS lines, sum(sales_cents) AS sales FROM {_lines} GROUP BY ALL) e
FULL JOIN (SELECT ordered_on, count(*) AS lines, sum(sales_cents) AS sales FROM {_facts} GROUP BY ALL) s
    ON e.ordered_on IS NOT DISTINCT FROM s.ordered_on
