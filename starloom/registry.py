"""Registry of built-in queries by name. Each takes a SparkSession and a data directory, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.deliveries import queries as deliveries
from starloom.maintenance import queries as maintenance
from starloom.models import queries as models
from starloom.quality import queries as quality
from starloom.reports import queries as reports
from starloom.retail import queries as retail
from starloom.retail import steps
from starloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        retail,
        steps,
        deliveries,
        maintenance,
        quality,
        reports,
        models,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
