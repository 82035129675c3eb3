SELECT row_id, keys[1] AS id_fecha_orden, keys[2] AS id_fecha_envio, keys[3] AS id_producto, keys[4] AS id_cliente,
    keys[5] AS id_detalle_orden, keys[6] AS id_ubicgeografica,
    len([1 FOR found IN lookups IF len(found) = 0]) - (ordered_on IS NULL)::INT
        - (shipped_on IS NULL)::INT AS unmatched,
    len([1 FOR found IN lookups IF len(found) > 1]) AS ambiguous,
    unmatched + ambiguous = 0 AS accepted
FROM (
    SELECT *, [CASE WHEN len(found) = 1 THEN found[1] END FOR found IN lookups] AS keys
    FROM (SELECT *, [order_date, ship_date, product, customer, order_detail, geography] AS lookups FROM {_line_matches})
)
