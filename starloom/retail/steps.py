"""Individual steps of the sales load, exposed as queries for inspecting their effect on an export.

Steps that need only one Spark call make it directly; the others use the same functions as the load.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import CALENDAR_PARTS
from starloom.functions.text import code_through_number
from starloom.operators.dedup import keep_first
from starloom.operators.ordering import add_row_numbers
from starloom.plans.dimensions import FIRST_SEEN, build_dimension, find_members
from starloom.plans.facts import build_fact
from starloom.plans.model import Dimension
from starloom.retail.model import (
    CALENDAR,
    EXPORT,
    GEOGRAPHY,
    MISSING_POSTAL_CODE,
    PRODUCT,
    SALES_STAR,
    parse_line_date,
)
from starloom.retail.tables import StoredStar, order_feed, order_lines
from starloom.sources.warehouse import scratch_warehouse


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored products' surrogate and natural keys, the only columns a lookup needs."""
    return StoredStar(spark, data_dir)[PRODUCT.table].select(
        PRODUCT.key, *PRODUCT.natural_columns
    )


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product dimension, fully overwrite a scratch copy of the stored table and return the result."""
    warehouse = scratch_warehouse(
        spark, {PRODUCT.table: StoredStar(spark, data_dir)[PRODUCT.table]}
    )
    rebuilt_products = build_dimension(
        order_lines(spark, data_dir), SALES_STAR, PRODUCT
    )
    return warehouse.replace({PRODUCT.table: rebuilt_products})[PRODUCT.table]


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the product columns of each order line."""
    return order_lines(spark, data_dir).select(
        "row_id", *SALES_STAR.source_columns(PRODUCT.table)
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the order ID and measures, renamed to their fact table column names."""
    rename_map = {source: target for target, source in SALES_STAR.carried.items()}
    return (
        order_lines(spark, data_dir)
        .select("row_id", *rename_map)
        .withColumnsRenamed(rename_map)
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the dimensions' source columns from the order lines."""
    dimension_tables = (dimension.table for dimension in SALES_STAR.dimensions)
    return order_lines(spark, data_dir).drop(
        *SALES_STAR.source_columns(*dimension_tables)
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's order and ship dates and add their difference as ``days_to_ship``."""
    lines = order_lines(spark, data_dir).select("row_id", "order_date", "ship_date")
    parsed = lines.withColumns(
        {
            "order_date": parse_line_date("order_date"),
            "ship_date": parse_line_date("ship_date"),
        }
    )
    return parsed.withColumn(
        "days_to_ship", F.datediff("ship_date", "order_date").cast("long")
    )


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines with a null order date or ship date."""
    return (
        order_lines(spark, data_dir)
        .select("row_id", "order_date", "ship_date")
        .where(F.isnotnull("order_date") & F.isnotnull("ship_date"))
    )


def _lookup_dimension_keys(
    spark: SparkSession, data_dir: str, *roles: str
) -> DataFrame:
    model = replace(SALES_STAR, links=tuple(map(SALES_STAR.link, roles)), carried={})
    lines = order_lines(spark, data_dir)
    star = StoredStar(spark, data_dir)
    return build_fact(lines, model, star, strict_dates=False, keep=["row_id"])


def lookup_single_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each line's product and customer surrogate keys by single-column natural keys."""
    return _lookup_dimension_keys(spark, data_dir, "product", "customer")


def lookup_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each line's geography and order-detail surrogate keys by composite keys of six and two columns."""
    return _lookup_dimension_keys(spark, data_dir, "geography", "order_detail")


def lookup_role_playing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each line's order date and ship date keys in the role-playing date dimension."""
    return _lookup_dimension_keys(spark, data_dir, "order_date", "ship_date")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines on all 23 fields, keeping the first occurrence and counting occurrences in ``copies``.

    Duplicate entries would double-count sales. Comparison is null-safe, and strings must match exactly.
    """
    lines = order_lines(spark, data_dir).select("row_id", *EXPORT.names)
    return keep_first(lines, EXPORT.names, ["row_id"], copies=F.count("*"))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct locations, each with the row ID of its first occurrence."""
    locations = find_members(order_lines(spark, data_dir), SALES_STAR, GEOGRAPHY)
    return locations.withColumnRenamed(FIRST_SEEN, "first_row_id")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ship dates, including null."""
    return (
        order_lines(spark, data_dir)
        .select(parse_line_date("ship_date").alias(CALENDAR.day))
        .distinct()
    )


def surrogate_key_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense surrogate key to each order ID, including null, in order of first occurrence."""
    order_dimension = Dimension(
        "orders", key="order_key", natural_key={"order_id": "order_id"}
    )
    return build_dimension(order_lines(spark, data_dir), SALES_STAR, order_dimension)


def surrogate_key_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense surrogate keys to sorted order IDs, so keys do not depend on the export's row order.

    Order IDs are sorted by code point and returned with their line counts. Their cardinality is close to the number
    of lines, so the numbering is distributed across all tasks.
    """
    orders = (
        order_lines(spark, data_dir)
        .where(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(F.count("*").alias("lines"))
    )
    return add_row_numbers(orders, ["order_id"], "order_key").select(
        "order_key", "order_id", "lines"
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to lines by order date, nulls last.

    Late-arriving lines are placed in chronological order. Ties keep their original order, and unparseable dates are
    treated as null.
    """
    lines = order_lines(spark, data_dir).select(
        "row_id", parse_line_date("order_date").alias("ordered_on")
    )
    return add_row_numbers(
        lines, [F.asc_nulls_last("ordered_on"), "row_id"], "sorted_no"
    )


def union_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot both date columns into one in a single scan, keeping duplicates and nulls."""
    return order_lines(spark, data_dir).unpivot(
        "row_id", ["order_date", "ship_date"], "date_role", "date_text"
    )


def cast_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's postal code as a string, along with the legacy value produced by a numeric round trip."""
    postal_code = F.col("postal_code").cast("string")
    return order_lines(spark, data_dir).select(
        "row_id",
        postal_code.alias("postal_code"),
        code_through_number(postal_code).alias("legacy_postal_code"),
    )


def fill_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's postal code, filling nulls with the placeholder."""
    return (
        order_lines(spark, data_dir)
        .select("row_id", "postal_code")
        .fillna(MISSING_POSTAL_CODE)
    )


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each change event's timestamp to a date, without time zone conversion."""
    return order_feed(spark, data_dir).select(
        "event_id", F.col("changed_at").cast("date").alias("changed_on")
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month and day from each line's order date."""
    return _order_date_parts(spark, data_dir, "anio", "mes", "dia")


def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full English month name of each line's order date."""
    return _order_date_parts(spark, data_dir, "mes_nombre")


def _order_date_parts(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    lines = order_lines(spark, data_dir).select(
        "row_id", parse_line_date("order_date").alias(CALENDAR.day)
    )
    return lines.withColumns(
        {
            name: CALENDAR_PARTS[CALENDAR.attributes[name]](CALENDAR.day)
            for name in attributes
        }
    )
