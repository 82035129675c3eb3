"""Customer reports: RFM scores, cohort retention, monthly snapshots and reach.

Facts are pre-aggregated to one row per customer or customer-month, so high-volume customers do not skew the windows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_index, month_start
from starloom.functions.money import cents_or_zero
from starloom.functions.sketches import distinct_sketch, sketch_merge_salt
from starloom.operators.quantiles import exact_quantiles
from starloom.plans.model import Tables
from starloom.reports.facts import get_dated_sales, get_sales_with_attributes
from starloom.retail.model import CALENDAR
from starloom.sources.scratch import materialize

_QUINTILES = {f"quintile_{k}": Fraction(k, 5) for k in range(1, 5)}


def compute_customer_activity(
    purchases: DataFrame,
    customer_col: str,
    date_col: str,
    order_id_col: str,
    amount_col: str,
) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and exact ``total_sales`` for each customer.

    Recency is relative to the latest purchase across all customers.
    """
    customers = materialize(
        purchases.groupBy(customer_col).agg(
            F.unix_date(F.max(date_col)).cast("long").alias("last_day"),
            F.count_distinct(order_id_col).alias("order_count"),
            F.sum(cents_or_zero(amount_col)).alias("total_sales"),
        )
    )
    latest_day = customers.agg(F.max("last_day")).first()[0] or 0
    recency = (latest_day - F.col("last_day")).alias("recency_days")
    return customers.select(customer_col, recency, "order_count", "total_sales")


def compute_rfm_scores(star: Tables) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5, by the fraction of customers with strictly worse values.

    A value is better than at least k/5 of customers if and only if it exceeds the k-th quintile. Twelve exact
    thresholds therefore determine all scores, which avoids ranking the customers.
    """
    facts = get_dated_sales(star, "id_cliente")
    customers = compute_customer_activity(
        facts, "id_cliente", "ordered_on", "orden_ID", "monto_ventas"
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": F.col("total_sales"),
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    thresholds = {
        name: values
        for name, *values in exact_quantiles(
            unpivoted, ["score"], "merit", _QUINTILES
        ).collect()
    }

    def score_expr(name: str) -> Column:
        exceeded_flags = (
            (metrics[name] > threshold).cast("long")
            for threshold in thresholds.get(name, ())
        )
        return sum(exceeded_flags, start=F.lit(1).cast("long"))

    scored = customers.withColumns({name: score_expr(name) for name in metrics})
    return scored.withColumn("total_sales", F.col("total_sales").cast("double"))


def compute_cohort_retention(star: Tables) -> DataFrame:
    """Compute monthly active customers and retention for each cohort, defined by first order month."""
    months_since = (
        (month_index("month") - month_index("cohort_month"))
        .cast("long")
        .alias("months_since")
    )
    return (
        get_dated_sales(star, "id_cliente")
        .select("id_cliente", month_start("ordered_on").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("id_cliente"))
        )
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"))
        # Every customer is active in their first month, so the maximum is the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def build_monthly_snapshot(star: Tables) -> DataFrame:
    """Compute each customer's monthly and lifetime sales for every calendar month from their first order onward.

    To fill gaps, each active month is exploded over a slice of the calendar's months, up to the customer's next
    active month. The array of calendar months does not grow with the fact table.
    """
    months = (
        star[CALENDAR.table]
        .agg(F.sort_array(F.collect_set(month_start(CALENDAR.day))))
        .scalar()
    )
    customer_window = Window.partitionBy("id_cliente").orderBy("month")
    month_ranges = (
        get_dated_sales(star, "id_cliente")
        .groupBy("id_cliente", month_start("ordered_on").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.sum(cents_or_zero("monto_ventas")).alias("sales"),
        )
        .withColumn("start", F.array_position(months, F.col("month")).cast("int"))
        .withColumns(
            {
                "end": F.lead("start").over(customer_window),
                "sales_to_date": F.sum("sales").over(customer_window),
            }
        )
        .withColumn(
            "covered",
            F.slice(
                months,
                F.col("start"),
                F.coalesce("end", F.size(months) + 1) - F.col("start"),
            ),
        )
    )
    is_active = F.col("offset") == 0
    return month_ranges.select(
        "*", F.posexplode("covered").alias("offset", "month_start")
    ).select(
        "id_cliente",
        "month_start",
        F.when(is_active, F.col("lines")).otherwise(0).alias("lines"),
        F.when(is_active, F.col("sales").cast("double"))
        .otherwise(0.0)
        .alias("month_sales"),
        F.col("sales_to_date").cast("double"),
    )


def build_reach_sketches(star: Tables) -> DataFrame:
    """Build one bounded-size row per market and month, with a line count and an HLL sketch of distinct customers."""
    return (
        get_sales_with_attributes(
            star, "id_cliente", order_date=["anio", "mes"], geography=["mercado"]
        )
        .where(F.isnotnull("anio"))
        .groupBy("mercado", "anio", "mes", sketch_merge_salt())
        .agg(
            F.count("*").alias("lines"),
            distinct_sketch("id_cliente").alias("customers"),
        )
        .groupBy("mercado", "anio", "mes")
        .agg(
            F.sum("lines").alias("lines"),
            F.hll_union_agg("customers").alias("customers"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by month, year, market and overall, using only `build_reach_sketches` output."""
    grain = F.get(
        F.lit(["month", "year", "market", "all"]), F.bit_count(F.grouping_id())
    )
    totals = sketches.rollup("mercado", "anio", "mes").agg(
        grain.alias("grain"),
        F.sum("lines").alias("lines"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
            "estimated_customers"
        ),
    )
    return totals.select(
        "grain", "mercado", "anio", "mes", "lines", "estimated_customers"
    )
