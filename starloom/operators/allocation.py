"""First-in, first-out (FIFO) allocation of receipts to withdrawals.

A running total of received units across all accounts maps each receipt to an interval. Each withdrawal also maps to an
interval, since the stock before it determines how much of that total has been consumed. Overlapping intervals are found
by sorting on their start offsets. Rows are not partitioned by account, so a skewed account can span multiple tasks, and
the cost does not depend on the number of units.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.ordering import SortedRows
from starloom.sources.scratch import materialize

# Wide enough that totals of 64-bit amounts do not overflow.
_UNITS_TYPE = "decimal(25,0)"


def allocate_fifo(
    df: DataFrame,
    account_cols: Sequence[str],
    order_cols: Sequence[str],
    amount_col: str,
) -> DataFrame:
    """Return one row per matched ``withdrawal`` and ``receipt``, with the positive number of ``units`` allocated.

    ``amount_col`` holds integers: positive for receipts and negative for withdrawals. Both are returned as structs of
    ``order_cols``, which must uniquely identify a row within an account. Units not covered by an earlier receipt
    produce one row with a null receipt and are never backfilled. A row with a null in ``account_cols`` or
    ``order_cols`` matches nothing.
    """
    units = F.col(amount_col).cast(_UNITS_TYPE).alias("_units")
    movements = df.where(F.col(amount_col) != 0).select(
        *account_cols, *order_cols, units
    )
    entry = F.struct(*order_cols).alias("_entry")
    has_valid_keys = F.array_min(
        F.array(*map(F.isnotnull, [*account_cols, *order_cols]))
    )
    timeline = _with_closing_rows(movements.where(has_valid_keys), account_cols)
    stock_levels = SortedRows(
        timeline, [*account_cols, "_closes", *order_cols]
    ).with_stock("_units", "_stock", "_received")
    is_receipt = F.col("_units") > 0
    start = F.col("_received") - F.when(is_receipt, 0).otherwise(F.col("_stock"))
    length = F.when(is_receipt, F.col("_units")).otherwise(
        F.least(-F.col("_units"), "_stock")
    )
    intervals = materialize(
        stock_levels.where("NOT _closes").select(
            entry, "_units", start.alias("_start"), (start + length).alias("_end")
        )
    )
    shortfalls = intervals.where(~is_receipt).selectExpr(
        "_entry", "NULL", "-_units - (_end - _start)"
    )
    null_key_rows = movements.where(~has_valid_keys).select(
        entry, F.lit(None), -F.col("_units")
    )
    allocations = (
        _find_interval_overlaps(intervals.where("_end > _start"))
        .union(shortfalls)
        .union(null_key_rows)
    )
    return allocations.where("units > 0").withColumn(
        "units", F.col("units").cast("long")
    )


def _with_closing_rows(movements: DataFrame, account_cols: Sequence[str]) -> DataFrame:
    """Filter to accounts that have a withdrawal, and append a ``_closes`` row to each that resets its stock to zero."""
    total_received = F.sum(F.greatest("_units", F.lit(0))).cast(_UNITS_TYPE)
    totals = movements.groupBy(*account_cols).agg(
        (-total_received).alias("_units"),
        F.bool_or(F.col("_units") < 0).alias("_closes"),
    )
    closing_rows = materialize(totals.where("_closes"))
    relevant_movements = join_lookups(
        movements, Lookup(closing_rows, account_cols, {"_closes": F.lit(False)})
    ).where("_closes IS NOT NULL")
    return relevant_movements.unionByName(closing_rows, allowMissingColumns=True)


def _find_interval_overlaps(intervals: DataFrame) -> DataFrame:
    """Match withdrawal intervals to the receipt intervals they overlap.

    Every overlap begins at the start of one of its two intervals. The other is the most recently started interval of
    the opposite type, so a forward fill finds it.
    """
    is_withdrawal = F.col("_units") < 0
    interval = F.struct("_entry", "_end")
    starts = intervals.select(
        "_start",
        F.when(is_withdrawal, interval).alias("_out"),
        F.when(~is_withdrawal, interval).alias("_in"),
    )
    paired = (
        SortedRows(starts, ["_start", F.isnull("_in")])
        .fill_forward("_out", "_in")
        .dropna()
    )
    return paired.selectExpr(
        "_out._entry AS withdrawal",
        "_in._entry AS receipt",
        "least(_out._end, _in._end) - _start AS units",
    )
