"""Tests for posting bookings and reversals to the correction journal, in one batch and incrementally."""

from datetime import date, datetime

from pyspark.sql import functions as F

from starloom.maintenance.feed import apply_feed
from starloom.maintenance.journal import JOURNAL, post_corrections
from starloom.retail.model import EXPORT
from starloom.retail.tables import order_feed, order_lines
from starloom.sources.warehouse import scratch_warehouse
from starloom.statements import get_statements
from starloom.streaming.feed import FEED_SCHEMA
from tests.support import assert_same_rows, run_duckdb_query, collect_sorted_rows, table


def test_each_event_reverses_previous_state(spark):
    changes = [
        (9, "update", 5),
        (8, "delete", None),
        (7, "delete", None),
        (6, "update", 0),
        (5, "UPDATE", 3),
    ]
    events = [
        {
            "event_id": event_id,
            "op": op,
            "row_id": 1,
            "changed_at": datetime(2024, 1, day, 23),
            "quantity": quantity,
        }
        for day, (event_id, op, quantity) in enumerate(changes, start=1)
    ]
    lines = table(
        spark, FEED_SCHEMA, [{"row_id": 1, "quantity": 2, "discount": 0.5}]
    ).select("row_id", *EXPORT.names)
    warehouse = scratch_warehouse(spark)
    feed = table(spark, FEED_SCHEMA, events * 2)
    assert [post_corrections(warehouse, lines, feed) for _ in range(2)] == [4, 0]
    assert collect_sorted_rows(
        warehouse.read(JOURNAL),
        "posted_on",
        "entry_kind",
        "event_id",
        "quantity",
        "discount",
    ) == [
        (date(2024, 1, 1), "booking", 9, 5, None),
        (date(2024, 1, 1), "reversal", 9, -2, 0.5),
        (date(2024, 1, 2), "reversal", 8, -5, None),
        (date(2024, 1, 4), "booking", 6, 0, None),
    ]


def test_incremental_posting_matches_single_batch(as_if_large, awkward_data):
    lines = order_lines(as_if_large, awkward_data)
    feed = order_feed(as_if_large, awkward_data)
    warehouse = scratch_warehouse(as_if_large)
    for batch in (feed.where("changed_at < TIMESTAMP_NTZ '2024-02-15'"), feed):
        assert post_corrections(warehouse, lines, batch) > 0
    assert_same_rows(
        warehouse.read(JOURNAL).collect(),
        run_duckdb_query(awkward_data, get_statements()["fact_correction_journal"]),
    )


def test_late_events_preserve_existing_entries_and_balances_reconcile(
    spark, awkward_data
):
    lines = order_lines(spark, awkward_data)
    feed = order_feed(spark, awkward_data)
    warehouse = scratch_warehouse(spark)
    post_corrections(warehouse, lines, feed.where("event_id % 2 = 0"))
    previous_journal = warehouse.read(JOURNAL)
    post_corrections(warehouse, lines, feed)
    journal = warehouse.read(JOURNAL)
    assert previous_journal.exceptAll(journal).isEmpty()
    assert (
        journal.count() == journal.select("event_id", "entry_kind").distinct().count()
    )
    entries = lines.unionByName(journal.select(*lines.columns))
    balances = (
        entries.groupBy("row_id")
        .agg(F.sum("quantity").alias("quantity"))
        .where("quantity != 0")
    )
    assert collect_sorted_rows(balances) == collect_sorted_rows(
        apply_feed(lines, feed).where("quantity != 0"), "row_id", "quantity"
    )
