"""Apply the change data capture (CDC) feed to export lines and their summary table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.functions.money import cents_or_zero
from starloom.operators.dedup import keep_last
from starloom.retail.model import parse_line_date
from starloom.sources.scratch import materialize_counted
from starloom.sources.warehouse import Warehouse

# Ordering columns for a line's change events; the event that sorts last takes precedence.
EVENT_ORDER = ["changed_at", "event_id"]

SUMMARY = "monthly_category_summary"
APPLIED_EVENTS = "summary_applied_events"
_GROUP_KEYS = ["order_month", "category"]


def filter_inserts(feed: DataFrame) -> DataFrame:
    """Return the insert events."""
    return feed.where(F.col("op") == "insert")


def filter_change_events(feed: DataFrame) -> DataFrame:
    """Return the insert, update and delete events. Other event types are no-ops."""
    return feed.where(F.col("op").isin("insert", "update", "delete"))


def deciding_events(feed: DataFrame) -> DataFrame:
    """Return each line's latest insert, update or delete, regardless of duplicate or out-of-order delivery."""
    return keep_last(filter_change_events(feed), ["row_id"], EVENT_ORDER)


def apply_feed(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply each line's latest change event as either a delete or a full-row upsert."""
    events = deciding_events(feed.select("op", *EVENT_ORDER, *lines.columns))
    unchanged_lines = lines.join(events, "row_id", "left_anti")
    return unchanged_lines.unionByName(
        events.where(F.col("op") != "delete").select(*lines.columns)
    )


def merge_feed(warehouse: Warehouse, table: str, feed: DataFrame) -> None:
    """Merge the feed into a table of export lines. The merge is idempotent.

    The table does not record when a line last changed, so successive feeds must be merged oldest first.
    """
    with warehouse.change() as change:
        change.replace(table, apply_feed(change[table], feed))


def build_summary(warehouse: Warehouse, lines: DataFrame) -> None:
    """Rebuild `SUMMARY` from the export, with line counts and sales by order month and category."""
    base_schema = "row_id long, order_month date, category string, lines long, total_sales decimal(24,2)"
    ledger = warehouse.spark.createDataFrame(
        [], f"{base_schema}, changed_at timestamp_ntz, event_id long"
    ).limit(0)
    warehouse.replace(
        {
            SUMMARY: _aggregate_contributions(_summary_contributions(lines)),
            APPLIED_EVENTS: ledger,
        }
    )


def refresh_summary(warehouse: Warehouse, lines: DataFrame, feed: DataFrame) -> None:
    """Incrementally refresh `SUMMARY` by retracting each changed line's old contribution and adding its new one.

    ``lines`` is the export that the summary was built from; only its changed lines are aggregated. `APPLIED_EVENTS`
    tracks the latest applied event for each changed line, so feeds may overlap, be replayed or arrive out of order.
    """
    with warehouse.change() as change:
        applied = change[APPLIED_EVENTS]
        events = deciding_events(
            feed.select("row_id", "op", *EVENT_ORDER, "order_date", "category", "sales")
        )
        last_applied = applied.select(
            "row_id", F.struct(*EVENT_ORDER).alias("in_force")
        )
        is_newer = F.isnull("in_force") | (F.struct(*EVENT_ORDER) > F.col("in_force"))
        updates, count = materialize_counted(
            _summary_contributions(
                events.join(last_applied, "row_id", "left").where(is_newer)
            )
        )
        if not count:
            return
        first_updates = updates.join(applied, "row_id", "left_anti")
        retractions = (
            applied.join(updates, "row_id", "left_semi")
            .drop(*EVENT_ORDER)
            .unionByName(
                _summary_contributions(lines.join(first_updates, "row_id", "left_semi"))
            )
        )
        contributions = (
            change[SUMMARY]
            .union(updates.select(*_GROUP_KEYS, "lines", "total_sales"))
            .union(
                retractions.select(*_GROUP_KEYS, -F.col("lines"), -F.col("total_sales"))
            )
        )
        ledger = applied.join(updates, "row_id", "left_anti").unionByName(updates)
        change.replace_all(
            {SUMMARY: _aggregate_contributions(contributions), APPLIED_EVENTS: ledger}
        )


def _summary_contributions(df: DataFrame) -> DataFrame:
    """Compute the summary contribution of each export line or change event. Deletes contribute zero."""
    is_feed = "op" in df.columns
    line_exists = F.col("op") != "delete" if is_feed else F.lit(True)
    return df.select(
        "row_id",
        month_start(parse_line_date("order_date")).alias("order_month"),
        "category",
        line_exists.cast("long").alias("lines"),
        cents_or_zero(F.when(line_exists, F.col("sales"))).alias("total_sales"),
        *(EVENT_ORDER if is_feed else ()),
    )


def _aggregate_contributions(contributions: DataFrame) -> DataFrame:
    totals = contributions.groupBy(*_GROUP_KEYS).agg(
        F.sum("lines").alias("lines"), F.sum("total_sales").alias("total_sales")
    )
    return totals.where("lines > 0")
