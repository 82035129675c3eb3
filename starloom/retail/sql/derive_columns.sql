SELECT row_id, ordered_on AS order_date, shipped_on AS ship_date, shipped_on - ordered_on AS days_to_ship FROM {_lines}
