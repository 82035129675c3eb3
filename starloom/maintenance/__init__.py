"""Incremental updates and integrity repairs for a loaded star schema, without a full rebuild."""
