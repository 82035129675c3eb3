"""An append-only fact table of bookings and reversals, so corrections never overwrite reported figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.maintenance.feed import EVENT_ORDER, filter_change_events, deciding_events
from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.ordering import SortedRows
from starloom.retail.model import EXPORT
from starloom.sources.scratch import materialize, materialize_counted, scratch_scope
from starloom.sources.warehouse import Snapshot, Warehouse

JOURNAL = "sales_journal"
POSTED_EVENTS = "sales_journal_events"

# Measures that are negated in a reversal. Discount is a non-additive rate, so it is copied unchanged.
_ADDITIVE_MEASURES = ("sales", "quantity", "profit", "shipping_cost")
_EVENT_COLUMNS = ["row_id", "op", *EVENT_ORDER]


def post_corrections(warehouse: Warehouse, lines: DataFrame, feed: DataFrame) -> int:
    """Append entries for unposted events to `JOURNAL`, and return the number of entries added.

    ``lines`` holds the initial state of every line and is not modified. Each event reverses the line's previous state,
    if any, and books the new state unless it is a delete. A late event, older than one already posted for its line,
    cannot change that line, so its booking is reversed immediately. A line's initial measures plus its entries
    therefore equal its current measures, however the feed is batched.
    """
    with scratch_scope(warehouse.spark), warehouse.change() as change:
        events = (
            filter_change_events(feed)
            .select(*_EVENT_COLUMNS, *EXPORT.names)
            .dropDuplicates(["event_id"])
        )
        if (posted := change.get(POSTED_EVENTS)) is not None:
            events = events.join(posted, "event_id", "left_anti")
        events, count = materialize_counted(
            events.select(*_EVENT_COLUMNS, _state_after_event().alias("state"))
        )
        if posted is not None and not count:
            return 0
        affected_ids = materialize(events.select("row_id").distinct())
        initial_states = lines.join(affected_ids, "row_id", "left_semi").select(
            "row_id", F.struct(*EXPORT.names).alias("state")
        )
        if posted is None:
            transitions = _with_previous_state(events, initial_states)
        else:
            transitions = _with_previous_state_incremental(
                events,
                initial_states,
                materialize(_get_latest_posted_events(change, affected_ids)),
            )
        change.append(POSTED_EVENTS, events.select(*_EVENT_COLUMNS))
        return change.append(JOURNAL, _build_journal_entries(transitions))


def _state_after_event() -> Column:
    """Return the line's state after an event as a struct, or null for a delete."""
    return F.when(F.col("op") != "delete", F.struct(*EXPORT.names))


def _get_latest_posted_events(tables: Snapshot, affected_ids: DataFrame) -> DataFrame:
    """Return the latest posted event for each affected line, with the state it booked."""
    latest = deciding_events(tables[POSTED_EVENTS]).join(
        affected_ids, "row_id", "left_semi"
    )
    bookings = (
        tables[JOURNAL]
        .where(F.col("entry_kind") == "booking")
        .select("event_id", *EXPORT.names)
    )
    booked_events = bookings.join(latest, "event_id").select(
        *_EVENT_COLUMNS, _state_after_event().alias("state")
    )
    return booked_events.unionByName(
        latest.where(F.col("op") == "delete"), allowMissingColumns=True
    )


def _with_previous_state_incremental(
    events: DataFrame, initial_states: DataFrame, latest_posted: DataFrame
) -> DataFrame:
    """Apply `_with_previous_state` on top of earlier postings. A late event uses its own state as the previous one."""
    event_order = F.struct(*EVENT_ORDER)
    joined = join_lookups(
        events, Lookup(latest_posted, ["row_id"], {"posted_until": event_order})
    )
    is_late = F.coalesce(event_order < F.col("posted_until"), F.lit(False))
    known_states = initial_states.unionByName(latest_posted, allowMissingColumns=True)
    on_time_events = _with_previous_state(
        joined.where(~is_late).select(*events.columns), known_states
    )
    return on_time_events.union(joined.where(is_late).select(*events.columns, "state"))


def _with_previous_state(events: DataFrame, known_states: DataFrame) -> DataFrame:
    """Add each event's previous state as ``replaced``. A skewed line's events are spread over several tasks."""
    timeline = materialize(
        events.withColumn("is_new", F.lit(True)).unionByName(
            known_states, allowMissingColumns=True
        )
    )
    sorted_timeline = SortedRows(timeline, ["row_id", *EVENT_ORDER])
    transitions = sorted_timeline.with_previous(
        previous_row_id="row_id", previous_state="state"
    ).where("is_new")
    previous_state = F.when(
        F.col("previous_row_id") == F.col("row_id"), F.col("previous_state")
    )
    return transitions.select(*events.columns, previous_state.alias("replaced"))


def _build_journal_entries(transitions: DataFrame) -> DataFrame:
    entry_pair = F.stack(
        F.lit(2), F.lit("reversal"), "replaced", F.lit("booking"), "state"
    ).alias("entry_kind", "line")
    entries = transitions.select("event_id", "row_id", "changed_at", entry_pair).where(
        "line IS NOT NULL"
    )
    flattened = entries.select(
        "event_id",
        "entry_kind",
        "row_id",
        F.to_date("changed_at").alias("posted_on"),
        "line.*",
    )

    def negate_if_reversal(measure: Column) -> Column:
        return F.when(
            (F.col("entry_kind") == "reversal") & (measure != 0), -measure
        ).otherwise(measure)

    return flattened.withColumns(
        {name: negate_if_reversal(F.col(name)) for name in _ADDITIVE_MEASURES}
    )
