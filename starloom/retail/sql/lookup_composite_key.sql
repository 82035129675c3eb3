SELECT row_id, id_ubicgeografica AS id_ubicGeografica, id_detalle_orden
FROM order_lines l
LEFT JOIN stored_locations g ON {_same_place}
LEFT JOIN stored_order_details d ON {_same_detail}
