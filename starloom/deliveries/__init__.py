"""Profile and stage delivered CSV files before loading."""
