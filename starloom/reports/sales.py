"""Sales reports by period, category, geography and order."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_index, month_start
from starloom.functions.money import cents, cents_or_zero, sum_money, sum_quantity
from starloom.plans.dimensions import find_members
from starloom.plans.facts import join_dimension_attributes
from starloom.plans.model import Tables
from starloom.reports.facts import get_dated_sales, get_sales_with_attributes
from starloom.retail.model import GEOGRAPHY, PRODUCT, SALES, SALES_STAR, parse_line_date
from starloom.sources.scratch import materialize

_PLACE_LEVELS = ["mercado", "pais", "estado", "ciudad"]


def aggregate_by_year_and_category(lines: DataFrame) -> DataFrame:
    """Aggregate line count, sales and profit by order year and product dimension category."""
    products = find_members(
        lines, SALES_STAR, replace(PRODUCT, attributes={"category": "category"})
    )
    order_year = F.year(parse_line_date("order_date")).cast("long").alias("order_year")
    yearly_totals = lines.groupBy("product_id", order_year).agg(
        F.count("*").alias("lines"),
        F.sum(cents("sales")).alias("sales"),
        F.sum(cents("profit")).alias("profit"),
    )
    # Pre-aggregation leaves one row per product and year, so this join is not skewed.
    with_category = yearly_totals.join(
        products, F.equal_null("product_id", "producto_ID")
    )
    return with_category.groupBy("order_year", "category").agg(
        F.sum("lines").alias("lines"),
        sum_money("sales").alias("total_sales"),
        sum_money("profit").alias("total_profit"),
    )


def aggregate_by_order(lines: DataFrame) -> DataFrame:
    """Return one row per order with its first customer, milestone dates and totals.

    ``completed_on`` is the latest ship date, or null if any line has no ship date.
    """
    return (
        lines.where(F.isnotnull("order_id"))
        .withColumns(
            {
                "order_date": parse_line_date("order_date"),
                "ship_date": parse_line_date("ship_date"),
            }
        )
        .groupBy("order_id")
        .agg(
            F.min_by("customer_id", "row_id").alias("customer_id"),
            F.min("order_date").alias("ordered_on"),
            F.min("ship_date").alias("first_shipped_on"),
            F.when(F.count("ship_date") == F.count("*"), F.max("ship_date")).alias(
                "completed_on"
            ),
            F.count("*").alias("lines"),
            F.count_distinct("product_id").alias("products"),
            *(
                sum_money(name).alias(f"total_{name}")
                for name in ("sales", "profit", "shipping_cost")
            ),
        )
    )


def build_geography_rollup(star: Tables) -> DataFrame:
    """Roll up line count, exact distinct customers and sales from city (``depth`` 4) to grand total (0)."""
    customer_location_totals = materialize(
        star[SALES]
        .groupBy(GEOGRAPHY.key, "id_cliente")
        .agg(F.count("*").alias("lines"), F.sum(cents("monto_ventas")).alias("sales"))
    )
    return (
        join_dimension_attributes(
            customer_location_totals, SALES_STAR, star, geography=_PLACE_LEVELS
        )
        .rollup(*_PLACE_LEVELS)
        .agg(
            (len(_PLACE_LEVELS) - F.bit_count(F.grouping_id()))
            .cast("long")
            .alias("depth"),
            F.sum("lines").alias("lines"),
            F.count_distinct("id_cliente").alias("customers"),
            sum_money("sales").alias("total_sales"),
        )
        .select("depth", *_PLACE_LEVELS, "lines", "customers", "total_sales")
    )


def build_margin_cube(star: Tables) -> DataFrame:
    """Build a profit margin cube over segment, category and discount. ``rolled_up`` is the grouping ID bitmask.

    Facts are pre-aggregated to the cube's finest grain, so only those rows are expanded into the eight grouping sets.
    """
    cube_cols = ["segmento", "categoria", "desceunto"]
    facts = get_sales_with_attributes(
        star, "monto_ventas", "ganancia", customer=["segmento"], product=["categoria"]
    )
    base_totals = facts.groupBy(*cube_cols).agg(
        F.count("*").alias("lines"),
        F.sum(cents("monto_ventas")).alias("sales"),
        F.sum(cents("ganancia")).alias("profit"),
    )
    totals = base_totals.cube(*cube_cols).agg(
        F.grouping_id().cast("long").alias("rolled_up"),
        F.sum("lines").alias("lines"),
        sum_money("sales").alias("total_sales"),
        sum_money("profit").alias("total_profit"),
    )
    margin = F.try_divide("total_profit", "total_sales").alias("margin")
    return totals.select(
        "rolled_up", *cube_cols, "lines", "total_sales", "total_profit", margin
    )


def compute_monthly_growth(star: Tables) -> DataFrame:
    """Compute monthly, year-to-date and trailing three-month sales and year-over-year growth per sub-category."""
    monthly_sales = (
        get_dated_sales(star)
        .groupBy("id_producto", month_start("ordered_on").alias("month_start"))
        .agg(F.sum(cents_or_zero("monto_ventas")).alias("sales"))
        .join(star[PRODUCT.table], "id_producto", "left")
        .groupBy("subcategoria", "month_start")
        .agg(F.sum("sales").alias("sales"))
    )
    # Use range frames over calendar months, not row frames, to handle months without sales correctly.
    month_window = Window.partitionBy("subcategoria").orderBy(
        month_index("month_start")
    )
    ytd_window = month_window.partitionBy("subcategoria", F.year("month_start"))
    sales = F.col("sales")
    prior_sales = F.sum("sales").over(month_window.rangeBetween(-12, -12))
    return monthly_sales.select(
        "subcategoria",
        "month_start",
        sales.cast("double").alias("month_sales"),
        F.sum(sales).over(ytd_window).cast("double").alias("ytd_sales"),
        F.sum(sales)
        .over(month_window.rangeBetween(-2, 0))
        .cast("double")
        .alias("trailing_sales"),
        prior_sales.cast("double").alias("prior_year_sales"),
        F.when(
            prior_sales > 0,
            (sales - prior_sales).cast("double") / prior_sales.cast("double"),
        ).alias("growth"),
    )


def build_yearly_bridge(star: Tables) -> DataFrame:
    """Build a price-volume bridge that splits each category's year-over-year sales change into four additive effects.

    For a product with units sold in both years, ``volume_effect`` is the change in units at the prior year's price
    and ``price_effect`` is the remainder. Products with units sold only in the current year count as
    ``new_products``, and all others as ``lost_products``. Only categories with facts in both years are returned.
    """
    sold_current = F.zeroifnull("units") > 0
    sold_prior = F.zeroifnull("prior_units") > 0
    sales_change = F.zeroifnull("sales") - F.zeroifnull("prior_sales")
    volume_effect = (
        (F.col("units") - F.col("prior_units"))
        * F.col("prior_sales").cast("double")
        / F.col("prior_units")
    )

    def sum_if(condition: Column, amount: Column) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0)).cast("double")

    return (
        _product_sales_with_prior_year(star)
        .join(star[PRODUCT.table], "id_producto", "left")
        .groupBy("categoria", "anio")
        .agg(
            sum_money("prior_sales").alias("prior_sales"),
            sum_if(sold_current & sold_prior, volume_effect).alias("volume_effect"),
            sum_if(sold_current & sold_prior, sales_change - volume_effect).alias(
                "price_effect"
            ),
            sum_if(sold_current & ~sold_prior, sales_change).alias("new_products"),
            sum_if(~sold_current, sales_change).alias("lost_products"),
            sum_money("sales").alias("total_sales"),
        )
        .dropna(subset=["prior_sales", "total_sales"])
    )


def _product_sales_with_prior_year(star: Tables) -> DataFrame:
    """Return yearly ``sales`` and ``units`` per product with the prior year's values. Either year's may be null."""
    measure_cols = ["sales", "units", "prior_sales", "prior_units"]
    stack_years_expr = (
        "stack(2, anio, sales, units, NULL, NULL, anio + 1, NULL, NULL, sales, units)"
    )
    return (
        get_sales_with_attributes(star, "monto_ventas", "cantidad", order_date=["anio"])
        .where(F.isnotnull("anio"))
        .groupBy("id_producto", "anio")
        .agg(
            F.sum(cents("monto_ventas")).alias("sales"),
            sum_quantity("cantidad").alias("units"),
        )
        .select("id_producto", F.expr(stack_years_expr).alias("anio", *measure_cols))
        .groupBy("id_producto", "anio")
        .agg(*(F.max(name).alias(name) for name in measure_cols))
    )
