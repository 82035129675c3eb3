"""Exact quantiles per group, without holding a group's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.ordering import SortedRows


def histogram_quantile(
    value_col: str, cumulative_count: Column, group_size: Column, quantile: Fraction
) -> Column:
    """Return an aggregate that selects the histogram value at ascending rank ``ceil(quantile * group_size)``."""
    return F.min(
        F.when(
            cumulative_count * quantile.denominator >= group_size * quantile.numerator,
            F.col(value_col),
        )
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per group with a column for each named quantile, ignoring nulls and without interpolation."""
    histogram_df = (
        df.dropna(subset=[value_col])
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_count"))
    )
    cumulative_df = SortedRows(
        histogram_df, [*group_cols, value_col]
    ).with_running_total("_count", "_through")
    group_stats_df = cumulative_df.groupBy(*group_cols).agg(
        F.min(F.col("_through") - F.col("_count")).alias("_start"),
        F.sum("_count").alias("_size"),
    )
    joined_df = join_lookups(
        cumulative_df,
        Lookup(group_stats_df, group_cols, ["_start", "_size"], match_nulls=True),
    )
    cumulative_count = F.col("_through") - F.col("_start")
    group_size = F.col("_size")
    return joined_df.groupBy(*group_cols).agg(
        *(
            histogram_quantile(value_col, cumulative_count, group_size, q).alias(name)
            for name, q in quantiles.items()
        )
    )
