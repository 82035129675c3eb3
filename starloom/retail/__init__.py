"""Model, load entry points and queries for the retail sales star schema."""
