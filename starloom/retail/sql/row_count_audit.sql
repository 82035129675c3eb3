SELECT table_name, (SELECT count(*) FROM order_lines) AS rows_extracted, size AS rows_produced, size AS rows_loaded
FROM {_table_sizes}
