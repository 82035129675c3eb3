"""Match returned units to their original sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.allocation import allocate_fifo
from starloom.retail.model import parse_line_date


def match_returns(lines: DataFrame) -> DataFrame:
    """Allocate negative-quantity lines to earlier sales, returning ``units`` and ``days_held`` for each match.

    Allocation is FIFO per customer and product, by order date and then row ID. ``sale_row_id`` is null for unmatched
    units, including all units of a return with a missing customer, missing product or unparseable date.
    """
    dated_lines = lines.withColumn("day", parse_line_date("order_date"))
    return allocate_fifo(
        dated_lines, ["customer_id", "product_id"], ["day", "row_id"], "quantity"
    ).select(
        F.col("withdrawal.row_id").alias("return_row_id"),
        F.col("receipt.row_id").alias("sale_row_id"),
        "units",
        F.datediff("withdrawal.day", "receipt.day").cast("long").alias("days_held"),
    )
