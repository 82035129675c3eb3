WITH spans AS (
    SELECT mercado, ordered_on, shipped_on, count(*) AS lines, sum(sales_cents) AS sales FROM {_facts} GROUP BY ALL
),
grid AS (
    SELECT mercado, unnest((SELECT list(DISTINCT fecha_completa) FROM stored_dates)) AS fecha_completa
    FROM (SELECT DISTINCT mercado FROM spans)
)
SELECT fecha_completa, g.mercado, coalesce(sum(lines), 0)::BIGINT AS open_lines,
    coalesce(sum(sales), 0)::DOUBLE AS open_sales
FROM grid g
LEFT JOIN spans s ON s.mercado IS NOT DISTINCT FROM g.mercado
    AND ordered_on <= fecha_completa AND coalesce(shipped_on, 'infinity') > fecha_completa
GROUP BY ALL
