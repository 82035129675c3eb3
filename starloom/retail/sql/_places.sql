SELECT region, country AS pais, state AS estado, city AS ciudad, market AS mercado,
    coalesce(postal_code, 'N/A') AS codigo_postal, min(row_id) AS first_row_id
FROM order_lines
GROUP BY ALL
