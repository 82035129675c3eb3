"""Imputation and forecasting models for the sales data."""
