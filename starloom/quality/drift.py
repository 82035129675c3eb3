"""Measure categorical distribution drift between a new source and the data it will replace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import Lookup, join_lookups
from starloom.sources.scratch import materialize


def measure_drift(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Report each string column's ``drift``, added and removed label counts, and the label whose share changed most.

    Drift is the total variation distance: the fraction of rows that would have to change label for the distributions
    to match. It is null if either input is empty. Null counts as a label.
    """
    combined = old_df.select(*columns, F.lit(False).alias("is_new")).union(
        new_df.select(*columns, F.lit(True))
    )
    label_counts = materialize(
        combined.unpivot("is_new", list(columns), "column_name", "label")
        .groupBy("column_name", "label")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    totals = label_counts.groupBy("column_name").agg(
        F.sum("old").alias("all_old"), F.sum("new").alias("all_new")
    )
    share_diff = F.abs(F.try_divide("new", "all_new") - F.try_divide("old", "all_old"))
    return (
        join_lookups(
            label_counts, Lookup(totals, ["column_name"], ["all_old", "all_new"])
        )
        .groupBy("column_name")
        .agg(
            F.count_if(F.col("old") == 0).alias("appeared_labels"),
            F.count_if(F.col("new") == 0).alias("vanished_labels"),
            F.min_by("label", F.struct(-share_diff, "label")).alias("most_moved_label"),
            (F.sum(share_diff) / 2).alias("drift"),
        )
    )
