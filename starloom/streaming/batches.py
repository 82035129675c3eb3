"""Write a stream to a warehouse with exactly-once semantics for both micro-batches and events."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import month_index
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.warehouse import StagedChange, Warehouse


@dataclass(frozen=True)
class StreamTarget:
    """The target warehouse, checkpoint location and trigger interval of a streaming job.

    ``checkpoint`` is a persistent folder on shared storage, dedicated to one job. With an ``interval`` such as
    "1 minute" the job keeps running; without one it processes all available data and stops.
    """

    warehouse: Warehouse
    checkpoint: str
    interval: str | None = None


def start_stream(
    stream: DataFrame,
    target: StreamTarget,
    stage_batch: Callable[[StagedChange, DataFrame], None],
) -> StreamingQuery:
    """Start or resume a streaming query that calls ``stage_batch`` to stage each micro-batch's writes.

    The writes are published atomically with the batch ID, so a committed batch is skipped if Spark replays it after a
    restart.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        marker_name = (
            f"stream {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        with scratch_scope(spark), target.warehouse.change() as change:
            if batch_id > change.mark(marker_name, default=-1):
                stage_batch(change, batch)
                change.marks[marker_name] = batch_id

    trigger = (
        {"processingTime": target.interval}
        if target.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=target.checkpoint)
    )


def deduplicate_events(change: StagedChange, table: str, batch: DataFrame) -> DataFrame:
    """Return the batch's distinct events not yet processed for ``table``, and record their IDs in a state table.

    Events can be arbitrarily late, so Spark's streaming deduplication could never expire its state, and it would send
    all duplicates of an event to one task. Here duplicates are reduced before the shuffle. A redelivered event has the
    same ``sent_at``, so the state table is partitioned by month and reads are pruned to the batch's months and days.
    """
    state_table = f"{table}_events"
    sent_date = F.col("sent_at").cast("date")
    events_df = batch.withColumns(
        {"sent_on": sent_date, "sent_month": F.zeroifnull(month_index(sent_date))}
    )
    new_events_df = events_df.dropDuplicates(["event_id"])
    days, months = events_df.agg(
        F.collect_set("sent_on"), F.collect_set("sent_month")
    ).first()
    if (state_df := change.partitions(state_table, months)) is not None:
        processed_df = state_df.where(F.col("sent_on").isin(days) | F.isnull("sent_on"))
        new_events_df = new_events_df.join(processed_df, "event_id", "left_anti")
    new_events_df = materialize(new_events_df)
    change.append(
        state_table,
        new_events_df.select("event_id", "sent_on", "sent_month"),
        partition_by="sent_month",
    )
    return new_events_df.drop("sent_month")
