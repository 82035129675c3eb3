"""Column expressions built from Spark functions: dates, money, text and CSV fields."""
