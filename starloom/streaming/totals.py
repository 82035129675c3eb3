"""Daily feed aggregates. Each batch is merged into a table with one row per day and grouping key, not per event."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.money import cents
from starloom.maintenance.feed import filter_inserts
from starloom.sources.warehouse import StagedChange
from starloom.streaming.batches import StreamTarget, deduplicate_events, start_stream

DAILY_SALES = "daily_sales"
FEED_HEALTH = "feed_health"

LATE_AFTER_SECONDS = 3600


def total_daily_sales(feed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain `DAILY_SALES`: booked totals per market and insert event date, including all late-arriving inserts."""
    bookings = filter_inserts(feed).select(
        "event_id", "changed_at", "sent_at", "market", "sales", "profit"
    )
    return start_stream(bookings, target, _update_daily_sales)


def _update_daily_sales(change: StagedChange, batch: DataFrame) -> None:
    metrics = deduplicate_events(change, DAILY_SALES, batch).select(
        F.col("changed_at").cast("date").alias("booked_on"),
        "market",
        F.lit(1).alias("lines"),
        cents("sales").alias("total_sales"),
        cents("profit").alias("total_profit"),
    )
    agg_funcs = {"lines": F.sum, "total_sales": F.sum, "total_profit": F.sum}
    _merge_aggregates(change, DAILY_SALES, metrics, ["booked_on", "market"], agg_funcs)


def monitor_feed(feed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain `FEED_HEALTH`: counts of deliveries and of distinct, late and early events per day and operation."""
    return start_stream(
        feed.select("event_id", "op", "changed_at", "sent_at"),
        target,
        _update_feed_health,
    )


def _update_feed_health(change: StagedChange, batch: DataFrame) -> None:
    delay = (F.col("sent_at") - F.col("changed_at")).cast("decimal(20,6)")
    deliveries = batch.select(
        F.col("sent_at").cast("date").alias("sent_on"),
        "op",
        F.lit(1).alias("deliveries"),
    )
    events = deduplicate_events(change, FEED_HEALTH, batch).select(
        "sent_on",
        "op",
        F.lit(1).alias("distinct_events"),
        (delay > LATE_AFTER_SECONDS).cast("long").alias("late_events"),
        (delay < 0).cast("long").alias("early_events"),
        delay.cast("double").alias("max_delay_seconds"),
    )
    counter_aggs = dict.fromkeys(
        ["deliveries", "distinct_events", "late_events", "early_events"], F.sum
    )
    metrics = deliveries.unionByName(events, allowMissingColumns=True)
    _merge_aggregates(
        change,
        FEED_HEALTH,
        metrics,
        ["sent_on", "op"],
        {**counter_aggs, "max_delay_seconds": F.max},
    )


def _merge_aggregates(
    change: StagedChange,
    table: str,
    metrics: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> None:
    """Merge ``metrics`` into an aggregate table. Each column's function must be able to re-aggregate its own output."""
    existing_df = change.get(table)
    df = metrics if existing_df is None else existing_df.unionByName(metrics)
    change.replace(
        table,
        df.groupBy(*keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        ),
    )
