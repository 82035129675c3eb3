"""Data quality: export profiling, conflict detection, and reconciliation of the star schema against the export."""
