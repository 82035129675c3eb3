"""Entry points for incremental loads into a published sales star. They take the same options as the initial load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.maintenance.dimensions import append_members
from starloom.maintenance.feed import filter_inserts
from starloom.maintenance.star import load_increment
from starloom.retail.loads import DEFAULT_OPTIONS, ExportOptions, open_export
from starloom.retail.model import SALES_STAR, SALES_STAR_BY_EVENT
from starloom.sources.scratch import scratch_scope
from starloom.sources.warehouse import Warehouse, open_warehouse


def extend_dimension(
    spark: SparkSession,
    table: str,
    source: DataFrame | str,
    destination: Warehouse | str,
    *,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> range:
    """Append an export's new members to a published dimension, and return their assigned surrogate keys."""
    with scratch_scope(spark):
        lines = open_export(spark, source, table, options=options)
        return append_members(
            open_warehouse(spark, destination),
            lines,
            SALES_STAR,
            SALES_STAR.dimension(table),
        )


def load_feed_inserts(
    spark: SparkSession,
    feed: DataFrame,
    destination: Warehouse | str,
    *,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> int:
    """Idempotently load a change feed's inserts and their new dimension members. Return the number of lines added.

    The options are applied before both the dimension load and the key lookup, so the two see the same values.
    """
    with scratch_scope(spark):
        lines = options.apply(filter_inserts(feed))
        return load_increment(
            open_warehouse(spark, destination), lines, SALES_STAR_BY_EVENT
        ).count()
