"""Reconcile the export against the stored sales star.

Both sides are unioned and aggregated once. This avoids an outer join, treats nulls as equal, and lets partial
aggregation reduce skewed groups before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import cents_or_zero
from starloom.plans.facts import flatten_star
from starloom.plans.model import Tables
from starloom.retail.model import SALES_STAR, parse_line_date

_COMPARISON_COLUMNS = ["order_id", "product_id", "customer_id", "quantity", "sales"]


def reconcile_daily_totals(lines: DataFrame, star: Tables) -> DataFrame:
    """Compare line counts and sales totals by order date. A day that is not ``balanced`` needs reloading."""
    export_df = lines.select(parse_line_date("order_date").alias("ordered_on"), "sales")
    is_export = F.col("is_export")
    export_sales = F.sum(cents_or_zero(F.when(is_export, F.col("sales"))))
    stored_sales = F.sum(cents_or_zero(F.when(~is_export, F.col("sales"))))
    combined_df = _union_with_source_flag(
        export_df, flatten_star(SALES_STAR, star, ["order_date", "sales"])
    )
    return combined_df.groupBy("ordered_on").agg(
        *_line_counts(),
        export_sales.cast("double").alias("export_sales"),
        stored_sales.cast("double").alias("stored_sales"),
        (
            (F.count_if(is_export) == F.count_if(~is_export))
            & (export_sales == stored_sales)
        ).alias("balanced"),
    )


def diff_lines(lines: DataFrame, star: Tables) -> DataFrame:
    """Return the (order, product, customer, quantity, sales) combinations whose counts differ between the two sides."""
    combined_df = _union_with_source_flag(
        lines.select(*_COMPARISON_COLUMNS),
        flatten_star(SALES_STAR, star, _COMPARISON_COLUMNS),
    )
    return (
        combined_df.groupBy(*_COMPARISON_COLUMNS)
        .agg(*_line_counts())
        .where("export_lines != stored_lines")
    )


def _union_with_source_flag(export_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    return export_df.withColumn("is_export", F.lit(True)).union(
        stored_df.withColumn("is_export", F.lit(False))
    )


def _line_counts() -> list[Column]:
    return [
        F.count_if("is_export").alias("export_lines"),
        F.count_if(~F.col("is_export")).alias("stored_lines"),
    ]
