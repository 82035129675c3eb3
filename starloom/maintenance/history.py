"""Customer segment history (SCD Type 2), derived from the order dates of the export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.asof import attach_as_of
from starloom.operators.dedup import keep_last
from starloom.operators.ordering import add_row_numbers
from starloom.retail.model import NUMBER_COLUMNS, parse_line_date
from starloom.sources.warehouse import Warehouse

CUSTOMER_VERSIONS = "customer_versions"
VERSIONED_SALES = "versioned_sales"


def daily_segments(lines: DataFrame) -> DataFrame:
    """Return each customer's segment per order date, taken from the last line of that day.

    The result has at most one row per customer and day, however many lines a customer has.
    """
    dated_lines = lines.select(
        "customer_id", parse_line_date("order_date").alias("day"), "segment", "row_id"
    )
    return keep_last(
        dated_lines.dropna(subset=["customer_id", "segment"]),
        ["customer_id", "day"],
        ["row_id"],
    ).dropna()


def segment_history(lines: DataFrame) -> DataFrame:
    """Build one customer version per run of order dates with the same segment.

    ``valid_to`` is exclusive, and null for the current version.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    segments = daily_segments(lines).withColumn(
        "segment_before", F.lag("segment").over(customer_window)
    )
    return segments.where(~F.equal_null("segment", "segment_before")).select(
        "customer_id",
        F.row_number().over(customer_window).cast("long").alias("version_no"),
        "segment",
        F.col("day").alias("valid_from"),
        F.lead("day").over(customer_window).alias("valid_to"),
    )


def segment_at_shipping(lines: DataFrame) -> DataFrame:
    """As-of join each line to its customer's latest segment on or before the ship date."""
    shipments = lines.select(
        "row_id", "customer_id", parse_line_date("ship_date").alias("shipped_on")
    )
    return attach_as_of(
        shipments,
        daily_segments(lines),
        key="customer_id",
        row_time="shipped_on",
        observed_time="day",
        take={"segment_at_shipping": "segment", "observed_on": "day"},
        row_identity=["row_id"],
    ).drop("customer_id", "shipped_on")


def load_versioned_sales(warehouse: Warehouse, lines: DataFrame) -> None:
    """Publish the segment history as an SCD Type 2 dimension, with facts keyed to the version on their order date.

    Sales by segment then reflect each customer's segment at order time. A line gets a null key if it has no customer
    or order date, or predates its customer's first known segment.
    """
    dated_lines = lines.select(
        "row_id",
        "customer_id",
        parse_line_date("order_date").alias("ordered_on"),
        *NUMBER_COLUMNS,
    )
    with warehouse.change() as change:
        versions = add_row_numbers(
            segment_history(lines), ["customer_id", "version_no"], "version_key"
        )
        change.replace(CUSTOMER_VERSIONS, versions)
        facts = attach_as_of(
            dated_lines,
            change[CUSTOMER_VERSIONS],
            key="customer_id",
            row_time="ordered_on",
            observed_time="valid_from",
            take={"version_key": "version_key"},
            row_identity=["row_id"],
        )
        change.replace(
            VERSIONED_SALES,
            facts.select("row_id", "version_key", "ordered_on", *NUMBER_COLUMNS),
        )
