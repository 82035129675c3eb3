FROM {_date_cells}
