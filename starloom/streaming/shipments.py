"""Match each new order line with the update that confirms its shipment.

A stream-stream outer join requires a watermark, which would drop late events, and causes a many-to-many fan-out on hot
keys. Instead, placements and confirmations are stored in tables, and each batch reprocesses only the lines it affects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.asof import attach_as_of
from starloom.operators.lookup import Lookup, join_lookups
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import StagedChange
from starloom.streaming.batches import StreamTarget, start_stream
from starloom.streaming.keyed import KeyedTable

CONFIRM_WITHIN_HOURS = 168
CONFIRMATIONS = "shipping_confirmations"


def _earliest_confirmation(rows: DataFrame) -> DataFrame:
    return rows.groupBy("event_id", "row_id", "placed_at").agg(
        F.min("confirmed_at").alias("confirmed_at")
    )


PLACEMENTS = KeyedTable("placements", "event_id", _earliest_confirmation)


def match_shipments(feed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain `PLACEMENTS`: each line inserted without a ship date and its first confirmation within a week."""
    is_placement = (F.col("op") == "insert") & F.isnull("ship_date")
    is_confirmation = (F.col("op") == "update") & F.isnotnull("ship_date")
    events = feed.where(is_placement | is_confirmation).withColumn(
        "is_placement", is_placement
    )
    return start_stream(
        events.select("event_id", "row_id", "changed_at", "is_placement"),
        target,
        _match_batch,
    )


def _match_batch(change: StagedChange, batch: DataFrame) -> None:
    """Match confirmations to the batch's placements and to any stored placements the batch could affect."""
    events = materialize(batch.distinct())
    window = F.expr(f"INTERVAL {CONFIRM_WITHIN_HOURS} HOURS")
    placements = events.where("is_placement").select(
        "event_id", "row_id", F.col("changed_at").alias("placed_at")
    )
    confirmations = new_confirmations = events.where("NOT is_placement").select(
        "row_id", "changed_at"
    )
    if (stored_placements := PLACEMENTS.unmerged(change)) is not None:
        min_ts, max_ts = _time_span(events)
        affected_placements = _filter_to_affected_lines(
            stored_placements.where(
                F.col("placed_at").between(min_ts - window, max_ts)
            ),
            events,
        )
        placements = placements.union(
            affected_placements.select(*placements.columns)
        ).distinct()
        candidate_confirmations = change[CONFIRMATIONS].where(
            F.col("changed_at").between(min_ts, max_ts + window)
        )
        confirmations = new_confirmations.union(
            _filter_to_affected_lines(candidate_confirmations, events)
        )
    matched = attach_as_of(
        placements,
        confirmations.distinct(),
        key="row_id",
        row_time="placed_at",
        observed_time="changed_at",
        take={"confirmed_at": "changed_at"},
        row_identity=["event_id"],
        forward=True,
    )
    confirmed_at_in_window = F.when(
        F.col("confirmed_at") <= F.col("placed_at") + window, F.col("confirmed_at")
    )
    PLACEMENTS.upsert(
        change, matched.withColumn("confirmed_at", confirmed_at_in_window)
    )
    change.append(CONFIRMATIONS, new_confirmations)


def _time_span(events: DataFrame) -> list[Column]:
    """Return the batch's min and max ``changed_at`` as literals, so predicate pushdown can skip Parquet files."""
    bounds = events.agg(
        F.min("changed_at").cast("string"), F.max("changed_at").cast("string")
    ).first()
    return [F.lit(ts).cast("timestamp_ntz") for ts in bounds]


def _filter_to_affected_lines(stored_df: DataFrame, events: DataFrame) -> DataFrame:
    affected_keys = Lookup(
        events.select("row_id").distinct(), ["row_id"], {"is_touched": F.lit(True)}
    )
    return join_lookups(stored_df, affected_keys).where("is_touched").drop("is_touched")
