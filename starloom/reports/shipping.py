"""Shipping lead time and backlog reports."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import cents_or_zero
from starloom.operators.quantiles import histogram_quantile
from starloom.plans.dimensions import exclude_unknown_member
from starloom.plans.model import Tables
from starloom.reports.facts import get_sales_with_attributes
from starloom.retail.model import CALENDAR
from starloom.sources.scratch import materialize

_ORDER_AND_SHIP_DATES = {
    "order_date": {"ordered_on": CALENDAR.day},
    "ship_date": {"shipped_on": CALENDAR.day},
}


def compute_lead_times(star: Tables) -> DataFrame:
    """Compute the mean, median and 95th percentile of days from order to shipment, by ship mode and priority.

    Lines with missing dates or negative lead times are counted separately. Percentiles are exact and computed from
    a histogram whose row count per group is bounded by the calendar's date range.
    """
    group_cols = ["modo_envio", "prioridad"]
    facts = get_sales_with_attributes(
        star, order_detail=group_cols, **_ORDER_AND_SHIP_DATES
    )
    lead_time = F.datediff("shipped_on", "ordered_on").cast("long")
    histogram = facts.groupBy(*group_cols, lead_time.alias("days")).agg(
        F.count("*").alias("lines")
    )
    days, line_count = F.col("days"), F.col("lines")
    valid_count = F.when(days >= 0, line_count)
    group_window = Window.partitionBy(*group_cols)
    cumulative_histogram = histogram.withColumns(
        {
            "so_far": F.sum(valid_count).over(group_window.orderBy("days")),
            "size": F.sum(valid_count).over(group_window),
        }
    )
    return cumulative_histogram.groupBy(*group_cols).agg(
        F.sum(line_count).alias("lines"),
        F.sum(F.when(F.isnull(days), line_count).otherwise(0)).alias("undated_lines"),
        F.sum(F.when(days < 0, line_count).otherwise(0)).alias("negative_lines"),
        (F.sum(days * valid_count) / F.sum(valid_count)).alias("mean_days"),
        histogram_quantile(
            "days", F.col("so_far"), F.col("size"), Fraction(1, 2)
        ).alias("median_days"),
        histogram_quantile(
            "days", F.col("so_far"), F.col("size"), Fraction(95, 100)
        ).alias("p95_days"),
    )


def compute_backlog(star: Tables) -> DataFrame:
    """Compute the count and sales of lines ordered but not yet shipped, per calendar day and market.

    A line enters the backlog on its order date and leaves on its ship date. Running totals of these movements give
    the daily balance without a range join between lines and days.
    """
    movements = materialize(_backlog_movements(star))
    # Safe to collect into one array: the number of calendar days does not grow with the fact table.
    calendar_days = (
        exclude_unknown_member(star[CALENDAR.table], CALENDAR)
        .agg(F.collect_set(CALENDAR.day))
        .scalar()
    )
    date_spine = (
        movements.select("mercado")
        .distinct()
        .withColumn("days", calendar_days)
        .selectExpr("mercado", "explode(days) AS day", "0 AS lines", "0 AS sales")
    )
    running_window = Window.partitionBy("mercado").orderBy("day")
    return (
        movements.where(F.isnotnull("day"))
        .unionByName(date_spine)
        .groupBy("day", "mercado")
        .agg(
            F.sum(F.sum("lines")).over(running_window).alias("open_lines"),
            F.sum(F.sum("sales"))
            .over(running_window)
            .cast("double")
            .alias("open_sales"),
        )
        .withColumnRenamed("day", CALENDAR.day)
    )


def _backlog_movements(star: Tables) -> DataFrame:
    """Return the net change in backlog ``lines`` and ``sales`` per ``day`` for every market in the fact table."""
    is_ever_open = F.isnotnull("ordered_on") & (
        F.isnull("shipped_on") | (F.col("shipped_on") > F.col("ordered_on"))
    )
    return (
        get_sales_with_attributes(star, geography=["mercado"], **_ORDER_AND_SHIP_DATES)
        .withColumn("lines", is_ever_open.cast("long"))
        .withColumn("sales", cents_or_zero(F.when(is_ever_open, F.col("monto_ventas"))))
        .selectExpr(
            "mercado",
            "stack(2, ordered_on, lines, sales, shipped_on, -lines, -sales) AS (day, lines, sales)",
        )
        .groupBy("mercado", "day")
        .agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
    )
