"""Detect attribute and hierarchy conflicts between source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dependencies import count_value_pairs


def find_attribute_conflicts(
    df: DataFrame, pairs: Sequence[tuple[str, str]], position_col: str
) -> DataFrame:
    """Find the keys with multiple values for each (key, attribute) column pair.

    Reports the first value, which deduplication keeps, and the number of rows with a different value.
    """
    value_counts = count_value_pairs(df, pairs, first_seen=F.min(position_col))
    key_stats = value_counts.groupBy("pair_no", "key").agg(
        F.min_by("value", "first_seen").alias("kept_value"),
        F.count("*").alias("distinct_values"),
        F.sum("lines").alias("lines"),
        (F.sum("lines") - F.min_by("lines", "first_seen")).alias("overruled_lines"),
    )
    attribute_name = F.get(F.lit([attribute for _, attribute in pairs]), "pair_no")
    conflicts = key_stats.where("distinct_values > 1").withColumn(
        "pair_no", attribute_name
    )
    return conflicts.withColumnsRenamed(
        {"pair_no": "attribute_name", "key": "business_key"}
    )


def find_hierarchy_conflicts(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """For each (child, parent) column pair, find children with multiple parents and report the most frequent parent."""
    child_stats = (
        count_value_pairs(df, pairs)
        .dropna()
        .groupBy("pair_no", "key")
        .agg(
            F.count("*").alias("parents"),
            F.min_by("value", F.struct(-F.col("lines"), "value")).alias("usual_parent"),
            (F.sum("lines") - F.max("lines")).alias("other_lines"),
        )
    )
    child_column = F.get(F.lit([child for child, _ in pairs]), "pair_no")
    conflicts = child_stats.where("parents > 1").withColumn("pair_no", child_column)
    return conflicts.withColumnsRenamed(
        {"pair_no": "child_column", "key": "child_value"}
    )
