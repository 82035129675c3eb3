"""Build and refresh star schema dimension, calendar and fact tables from a declarative model."""
