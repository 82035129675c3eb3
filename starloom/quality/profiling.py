"""Exact and approximate profiling of a flat source, used to design and size a star schema before building it."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.hashing import key_hash
from starloom.functions.sketches import distinct_sketch, sketch_merge_salt
from starloom.operators.sizing import repartition_if_small

# Frequent-items sketches of this capacity have a count error below 0.1% of the row count.
_TRACKED_VALUES = 3000
# Quantile sketches are exact up to this many values, and have a rank error of about 0.04% beyond that.
_QUANTILE_SKETCH_SIZE = 8192


def profile_columns(
    df: DataFrame, text_columns: Sequence[str], numeric_columns: Sequence[str]
) -> DataFrame:
    """Compute each column's null count, exact distinct count, and min and max string length or numeric value."""
    dtypes = dict(df.dtypes)
    columns = [*text_columns, *numeric_columns]
    # Integers get their own column because casting large values to double loses precision.
    slots = {"text": "string", "whole": "bigint", "real": "double"}

    def build_stack_row(index: int, name: str) -> str:
        target_slot = (
            "text"
            if name in text_columns
            else "whole" if dtypes[name].endswith("int") else "real"
        )
        values = (
            f"CAST({f'`{name}`' if slot == target_slot else 'NULL'} AS {dtype})"
            for slot, dtype in slots.items()
        )
        return ", ".join([str(index), *values])

    stack_args = ", ".join(build_stack_row(i, name) for i, name in enumerate(columns))
    values = repartition_if_small(df).selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_no, {', '.join(slots)})"
    )
    numeric_value = F.coalesce(F.col("whole").cast("double"), "real")
    is_null = F.isnull("text") & F.isnull(numeric_value)
    profiles = (
        values.groupBy("column_no", *slots)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(F.when(is_null, F.col("count"))).alias("null_values"),
            F.count_if(~is_null).alias("distinct_values"),
            F.min(F.length("text")).cast("long").alias("min_length"),
            F.max(F.length("text")).cast("long").alias("max_length"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
        )
    )
    names = df.sparkSession.range(1).select(
        F.posexplode(F.lit(columns)).alias("column_no", "column_name")
    )
    return (
        names.join(profiles, "column_no", "left")
        .fillna(0, ["null_values", "distinct_values"])
        .drop("column_no")
    )


def estimate_members(
    df: DataFrame, natural_keys: Mapping[str, Sequence[Column | str]]
) -> DataFrame:
    """Estimate the cardinality of each named natural key in one scan, without shuffling source rows."""
    sketches = df.groupBy(sketch_merge_salt()).agg(
        F.count("*").alias("lines"),
        *(
            distinct_sketch(key_hash(*key)).alias(name)
            for name, key in natural_keys.items()
        ),
    )
    estimates = sketches.agg(
        F.zeroifnull(F.sum("lines")).alias("lines"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in natural_keys
        ),
    )
    unpivoted = estimates.unpivot(
        "lines", list(natural_keys), "dimension_name", "estimated_members"
    )
    return unpivoted.select("dimension_name", "lines", "estimated_members")


def estimate_percentiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the given percentiles of each group's non-null values. Every estimate is an actual input value."""
    merged_sketch = F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    group_stats = (
        df.where(F.isnotnull(value_col))
        .groupBy(group_col, sketch_merge_salt())
        .agg(
            F.count("*").alias("lines"),
            F.kll_sketch_agg_double(value_col, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(group_col)
        .agg(
            F.sum("lines").alias("lines"),
            F.kll_sketch_get_quantile_double(merged_sketch, ranks).alias("estimates"),
        )
    )
    pairs = F.arrays_zip(F.lit(list(percentiles)).cast("array<long>"), "estimates")
    estimates = group_stats.select(
        group_col,
        "lines",
        F.inline(pairs).alias("percentile_no", f"estimated_{value_col}"),
    )
    return estimates.select(
        group_col, "percentile_no", "lines", f"estimated_{value_col}"
    )


def find_hot_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find each string column's values, including null, estimated to occur in at least ``min_share`` of the rows.

    Only fixed-size sketches are shuffled, regardless of cardinality.
    """
    partial_sketches = df.groupBy(sketch_merge_salt()).agg(
        F.count("*").alias("total_lines"),
        *(
            F.expr(f"approx_top_k_accumulate(`{name}`, {_TRACKED_VALUES})").alias(name)
            for name in columns
        ),
    )
    top_k = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_VALUES}), {math.ceil(1 / min_share)})"
    sketches = partial_sketches.unpivot(
        "total_lines", list(columns), "column_name", "sketch"
    )
    merged = sketches.groupBy("column_name").agg(
        F.expr(top_k).alias("top"), F.sum("total_lines").alias("total_lines")
    )
    candidates = merged.select(
        "column_name",
        F.inline("top").alias("key_value", "estimated_lines"),
        "total_lines",
    )
    return candidates.where(
        F.col("estimated_lines") >= min_share * F.col("total_lines")
    )
