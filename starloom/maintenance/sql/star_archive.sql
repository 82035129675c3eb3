WITH dated AS (
    SELECT f.*, row_number() OVER () AS fact_no, coalesce(fecha_completa < DATE '2021-01-01', false) AS is_old
    FROM stored_facts f LEFT JOIN stored_dates ON id_tiempo = id_fecha_orden
),
facts AS MATERIALIZED (
    SELECT *, if(orden_id IS NULL, is_old, bool_and(is_old) OVER (PARTITION BY orden_id)) AS moves FROM dated
),
uses AS (
    SELECT DISTINCT fact_no, moves,
        unnest(['d_producto', 'd_cliente', 'd_ubic_geo', 'd_detalle_orden', 'd_tiempo', 'd_tiempo']) AS table_name,
        unnest([id_producto, id_cliente, id_ubicgeografica, id_detalle_orden, id_fecha_orden, id_fecha_envio])
            AS member_key
    FROM facts
),
members AS (
    SELECT 'd_producto' AS table_name, id_producto AS member_key FROM stored_products
    UNION ALL SELECT 'd_cliente', id_cliente FROM stored_customers
    UNION ALL SELECT 'd_ubic_geo', id_ubicgeografica FROM stored_locations
    UNION ALL SELECT 'd_detalle_orden', id_detalle_orden FROM stored_order_details
    UNION ALL SELECT 'd_tiempo', id_tiempo FROM stored_dates
)
SELECT table_name, member_key, count(*) FILTER (NOT moves) AS live_facts, count(*) FILTER (moves) AS archived_facts,
    live_facts > 0 OR archived_facts = 0 AS in_live, archived_facts > 0 AS in_archive
FROM members LEFT JOIN uses USING (table_name, member_key)
GROUP BY table_name, member_key
