SELECT row_number() OVER (ORDER BY min(row_id)) AS id_ubicGeografica,
    region, country AS pais, state AS estado, city AS ciudad, market AS mercado, code AS codigo_postal
FROM (SELECT *, {_legacy_postal_code} AS code FROM order_lines)
GROUP BY region, country, state, city, market, code
