"""Row numbers, running totals and forward fills over a global sort order, without a single-partition window.

Rows are sorted into range partitions, one per task, and materialized once, because range boundaries are sampled and
must stay fixed between passes. Each range is then processed independently, using one value from the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Context, localcontext
from itertools import accumulate
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.operators.sizing import row_count_fits_broadcast, get_shuffle_partitions
from starloom.sources.scratch import materialize

# Per its docs, monotonically_increasing_id() puts the row index in the lower 33 bits and the partition ID above them.
_INDEX_BITS = 33


class SortedRows:
    """A globally sorted DataFrame. The sort key should be unique, since tied rows go to the same task."""

    def __init__(self, rows: DataFrame, order: Sequence[Column | str]):
        self._columns = rows.columns
        sorted_df = materialize(
            rows.orderBy(*order).withColumn("_slot", F.monotonically_increasing_id())
        )
        self._is_one_range = len(sorted_df.inputFiles()) <= 1
        self._rows = sorted_df.withColumn("_range", _range_of_slot())

    def numbered(self, output_col: str, start: int = 1) -> DataFrame:
        """Add consecutive row numbers beginning at ``start``."""
        return self._rows.select(
            *self._columns, self._row_number(start).alias(output_col)
        )

    def with_running_total(
        self, amount_col: str, total_col: str, number: str | None = None
    ) -> DataFrame:
        """Add the running total of a non-null integer or decimal column and, optionally, a 1-based row ``number``."""
        new_cols = {
            total_col: self._total_of_earlier_ranges(F.sum(amount_col))
            + F.sum(amount_col).over(_cumulative_range_window())
        }
        if number:
            new_cols[number] = self._row_number(1)
        return (
            _repartition_by_range_id(self._rows)
            .withColumns(new_cols)
            .select(*self._columns, *new_cols)
        )

    def with_stock(
        self, amount_col: str, stock_col: str, received_col: str
    ) -> DataFrame:
        """Add each row's opening stock as ``stock_col`` and the sum of preceding positive amounts as ``received_col``.

        Stock is the running total of a non-null integer or decimal column, floored at zero on each step. This equals
        the unclamped running total minus its running minimum.
        """

        def sum_preceding(value: Column) -> Column:
            return (
                self._total_of_earlier_ranges(F.sum(value))
                + F.sum(value).over(_cumulative_range_window())
                - value
            )

        totals = {
            stock_col: sum_preceding(F.col(amount_col)),
            received_col: sum_preceding(F.greatest(amount_col, F.lit(0))),
        }
        totals_df = _repartition_by_range_id(self._rows).withColumns(totals)
        running_min = F.least(
            self._over_earlier_ranges(totals_df, F.min(stock_col), min),
            F.min(stock_col).over(_cumulative_range_window()),
        )
        return totals_df.withColumn(stock_col, F.col(stock_col) - running_min).select(
            *self._columns, *totals
        )

    def fill_forward(self, *columns: str) -> DataFrame:
        """Forward-fill nulls in ``columns`` with the last preceding non-null value."""
        fill_exprs = {
            name: F.last(name, ignorenulls=True).over(_cumulative_range_window())
            for name in columns
        }
        return self._looking_back(fill_exprs, [F.isnotnull(name) for name in columns])

    def with_previous(self, **columns: str) -> DataFrame:
        """Add the previous row's value for each ``alias=column`` argument; null for the first row."""
        window = Window.partitionBy("_range").orderBy("_slot")
        return self._looking_back(
            {alias: F.lag(name).over(window) for alias, name in columns.items()},
            [F.lit(True)],
        )

    def _looking_back(
        self, window_exprs: Mapping[str, Column], conditions: Sequence[Column]
    ) -> DataFrame:
        """Add ``window_exprs``, evaluated over each range plus the last preceding row that matches each condition."""
        padded_df = (
            self._rows
            if self._is_one_range
            else self._rows.unionByName(self._inherited_rows(conditions))
        )
        result_df = (
            _repartition_by_range_id(padded_df)
            .withColumns(window_exprs)
            .where(_range_of_slot() == F.col("_range"))
        )
        return result_df.select(*dict.fromkeys([*self._columns, *window_exprs]))

    def _inherited_rows(self, conditions: Sequence[Column]) -> DataFrame:
        """For each range and condition, return a copy of the last matching row before that range."""
        range_ids, row_ids = [], []
        for condition in conditions:
            last_row_ids = _collect_per_range(
                self._rows, F.max(F.when(condition, F.col("_slot"))), absent=-1
            )
            range_ids += range(len(last_row_ids))
            row_ids += accumulate(last_row_ids[:-1], max, initial=-1)
        carryover_ids = pa.table(
            {"_range": pa.array(range_ids, pa.int32()), "_slot": row_ids}
        )
        # One row per range and condition, so the broadcast is bounded by the number of tasks.
        return self._rows.drop("_range").join(
            F.broadcast(self._rows.sparkSession.createDataFrame(carryover_ids)), "_slot"
        )

    def _row_number(self, start: int) -> Column:
        index_in_range = F.col("_slot").bitwiseAND(2**_INDEX_BITS - 1)
        return self._total_of_earlier_ranges(F.count("*")) + index_in_range + start

    def _total_of_earlier_ranges(self, aggregate: Column) -> Column:
        return self._over_earlier_ranges(self._rows, aggregate, add)

    def _over_earlier_ranges(
        self, rows: DataFrame, aggregate: Column, combine: Callable
    ) -> Column:
        """Reduce the aggregates of all preceding ranges with ``combine``, starting from zero."""
        if self._is_one_range:
            return F.lit(0)
        with localcontext(Context(prec=38)):
            offsets = list(
                accumulate(
                    _collect_per_range(rows, aggregate, absent=0), combine, initial=0
                )
            )
        # One string reaches the JVM much faster than thousands of literals. Catalyst constant-folds it into an array.
        data_type = rows.select(aggregate).dtypes[0][1]
        return F.get(
            F.split(F.lit(",".join(map(str, offsets))), ",").cast(
                f"array<{data_type}>"
            ),
            "_range",
        )


def _collect_per_range(rows: DataFrame, aggregate: Column, absent: int) -> list:
    """Collect one aggregate per range, defaulting to ``absent``. This is the only data sent to the driver."""
    values_by_range = dict(rows.groupBy("_range").agg(aggregate).collect())
    values = map(values_by_range.get, range(max(values_by_range, default=0) + 1))
    return [absent if value is None else value for value in values]


def _range_of_slot() -> Column:
    return F.shiftright("_slot", _INDEX_BITS).cast("int")


def _repartition_by_range_id(rows: DataFrame) -> DataFrame:
    """Partition directly by range ID, since hashing would leave some tasks idle and give others several ranges."""
    return rows.repartitionById(get_shuffle_partitions(rows.sparkSession), "_range")


def _cumulative_range_window() -> WindowSpec:
    return (
        Window.partitionBy("_range")
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def add_row_numbers(
    rows: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    most_rows: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers in the given order, beginning at ``start``.

    ``most_rows`` is an optional upper bound on the number of rows, based on an actual count. If that many rows fit the
    broadcast threshold, they are numbered in a single task without being materialized first.
    """
    if most_rows is not None and row_count_fits_broadcast(rows.sparkSession, most_rows):
        sorted_df = rows.repartition(1).sortWithinPartitions(*order)
        return sorted_df.withColumn(output_col, F.monotonically_increasing_id() + start)
    return SortedRows(rows, order).numbered(output_col, start)
