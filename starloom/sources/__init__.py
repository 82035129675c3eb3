"""I/O for source CSV files, scratch tables and warehouses."""
