WITH places AS (
    SELECT 1 AS load_no, file_id AS major, line_no AS minor, region, country, state, city, market, postal_code
    FROM {_typed_records}
    WHERE file_id IN (SELECT file_id FROM {_file_checks} WHERE accepted)
    UNION ALL
    SELECT 2, row_id, 0, region, country, state, city, market, postal_code FROM order_lines
    UNION ALL
    SELECT 3, event_id, 0, region, country, state, city, market, postal_code FROM order_feed WHERE op = 'insert'
)
SELECT row_number() OVER (ORDER BY min(seen)) AS id_ubicGeografica,
    region, country AS pais, state AS estado, city AS ciudad, market AS mercado, code AS codigo_postal,
    ['files', 'export', 'feed'][min(load_no)] AS first_source
FROM (SELECT *, {_legacy_postal_code} AS code, row_number() OVER (ORDER BY load_no, major, minor) AS seen FROM places)
GROUP BY region, country, state, city, market, code
