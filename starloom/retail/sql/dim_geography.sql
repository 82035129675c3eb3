SELECT row_number() OVER (ORDER BY first_row_id) AS id_ubicGeografica, * EXCLUDE (first_row_id) FROM {_places}
