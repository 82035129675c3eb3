"""Deduplicate by key, keeping the first or last row in a given order.

``dropDuplicates`` keeps an arbitrary row, and a window sends all rows for a key to one task. These functions use
aggregations instead, so each task reduces its share of a hot key to one row before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the first row by ``order`` for each key, plus the named aggregates over all rows for that key.

    Null is treated as a regular key value. All values come from the selected row, including nulls.
    """
    return _deduplicate(rows, keys, order, F.min, F.min_by, extra_aggs)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Like `keep_first`, but return the last row for each key."""
    return _deduplicate(rows, keys, order, F.max, F.max_by, extra_aggs)


def _deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[..., Column],
    agg_by_fn: Callable[..., Column],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    aggregates = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    grouped = rows.groupBy(*keys)
    if len(order) == 1 and value_cols == list(order):
        # The ordering column is the only non-key column, which allows a hash aggregation instead of a sort.
        deduplicated = grouped.agg(agg_fn(order[0]).alias(order[0]), *aggregates)
    else:
        sort_key = order[0] if len(order) == 1 else F.struct(*order)
        deduplicated = grouped.agg(
            agg_by_fn(F.struct(*value_cols), sort_key).alias("_row"), *aggregates
        ).select("*", "_row.*")
    return deduplicated.select(*rows.columns, *extra_aggs)
