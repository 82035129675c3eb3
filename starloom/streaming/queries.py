"""Streaming jobs replayed over the tables in a data directory. Results are read from each job's output tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.fields import parse_number
from starloom.retail.model import CUSTOMER, EXPORT
from starloom.retail.tables import (
    StoredStar,
    export_records,
    lowercase_column_names,
    order_feed,
)
from starloom.sources.warehouse import Snapshot, scratch_warehouse
from starloom.streaming import feed
from starloom.streaming.files import FILE_LOG, LANDED_LINES, land_records
from starloom.streaming.replay import StreamingJob, replay
from starloom.streaming.shipments import PLACEMENTS, match_shipments
from starloom.streaming.totals import (
    DAILY_SALES,
    FEED_HEALTH,
    monitor_feed,
    total_daily_sales,
)


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    job: StreamingJob,
    tables: dict[str, DataFrame] | None = None,
) -> Snapshot:
    return replay(
        order_feed(spark, data_dir),
        feed.FEED_SCHEMA,
        job,
        scratch_warehouse(spark, tables),
    )


def stream_current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each order line in the feed, excluding deleted lines.

    Changes are applied in event-time order, not arrival order. A stale update that arrives after a delete does not
    restore the line.
    """
    return feed.current_lines(_replay_feed(spark, data_dir, feed.track_lines))


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per inserted order line, with surrogate keys from the stored dimensions.

    Duplicate deliveries are ignored. The feed's dates extend beyond the date dimension, so these facts store their
    two dates directly instead of date keys.
    """
    job = partial(feed.load_facts, dimensions=StoredStar(spark, data_dir).opened())
    return lowercase_column_names(
        _replay_feed(spark, data_dir, job)[feed.STREAMED_FACTS]
    )


def stream_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that the feed adds to a copy of the stored dimension.

    A customer's surrogate key is assigned in the first batch it appears in and never changes. Its attributes come
    from its earliest change event, even if that event arrives in a later batch.
    """
    initial_tables = {CUSTOMER.table: StoredStar(spark, data_dir)[CUSTOMER.table]}
    return lowercase_column_names(
        feed.added_customers(
            _replay_feed(spark, data_dir, feed.grow_customers, initial_tables)
        )
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sales and profit of newly booked order lines per day and market.

    Each insert is counted once, by event date rather than arrival date. Later updates and deletes do not affect
    the totals.
    """
    totals = _replay_feed(spark, data_dir, total_daily_sales)[DAILY_SALES]
    return totals.withColumns(
        {name: F.col(name).cast("double") for name in ("total_sales", "total_profit")}
    )


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return redelivery, lateness and clock skew metrics for the feed, per day and operation type.

    An event is late if it was sent more than an hour after the change occurred. An event sent before its change
    time indicates clock skew.
    """
    return _replay_feed(spark, data_dir, monitor_feed)[FEED_HEALTH]


def stream_order_to_ship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line placed without a ship date, with its confirmation time if confirmed within seven days.

    Lines with a null ``confirmed_at`` need follow-up. A confirmation is an update with a ship date, and it may
    arrive before the line's insert.
    """
    return PLACEMENTS.read(_replay_feed(spark, data_dir, match_shipments))
