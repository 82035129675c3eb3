"""Streaming tests: failure recovery, out-of-order events and file ingestion."""

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from starloom import Warehouse
from starloom.retail.model import CUSTOMER, EXPORT
from starloom.retail.tables import StoredStar, order_feed
from starloom.statements import get_statements
from starloom.streaming import feed as jobs
from starloom.streaming.batches import StreamTarget
from starloom.streaming.files import FILE_LOG, LANDED_LINES, land_folder
from starloom.streaming.queries import stream_dim_customer
from starloom.streaming.shipments import PLACEMENTS, match_shipments
from starloom.streaming.totals import (
    DAILY_SALES,
    FEED_HEALTH,
    monitor_feed,
    total_daily_sales,
)
from tests.exports import HEADER, LINES, write_export
from tests.support import assert_same_rows, run_duckdb_query, collect_sorted_rows, table

START_TIME = datetime(2024, 3, 8)


@pytest.fixture
def target(spark, tmp_path):
    return StreamTarget(
        Warehouse(spark, str(tmp_path / "warehouse")), str(tmp_path / "checkpoint")
    )


@pytest.fixture
def deliver(spark, tmp_path, target):
    """Return a helper that appends any given events to the inbox and runs a job on all available input."""

    def run(job, events=None):
        if events is not None:
            events_df = (
                table(spark, jobs.FEED_SCHEMA, events)
                if isinstance(events, list)
                else events
            )
            events_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        job(jobs.read_feed(spark, str(tmp_path / "inbox")), target).awaitTermination()
        return target.warehouse.snapshot()

    return run


def event(event_id, op, hours, row_id=1, **fields):
    return {
        "event_id": event_id,
        "op": op,
        "changed_at": START_TIME + timedelta(hours=hours),
        "sent_at": START_TIME,
        "row_id": row_id,
        **fields,
    }


@pytest.mark.parametrize(
    "name",
    [
        "stream_fact_load",
        "stream_feed_lateness",
        "stream_current_lines",
        "stream_order_to_ship",
    ],
)
def test_exactly_once_with_failures_before_and_after_publish(
    name, spark, small_data, deliver, monkeypatch
):
    job, read_result = {
        "stream_fact_load": (
            partial(jobs.load_facts, dimensions=StoredStar(spark, small_data)),
            lambda tables: tables[jobs.STREAMED_FACTS],
        ),
        "stream_feed_lateness": (monitor_feed, lambda tables: tables[FEED_HEALTH]),
        "stream_current_lines": (jobs.track_lines, jobs.current_lines),
        "stream_order_to_ship": (match_shipments, PLACEMENTS.read),
    }[name]
    events = [
        row.asDict()
        for row in order_feed(spark, small_data).orderBy("event_id").collect()
    ]
    original_publish = Warehouse._publish

    def fail_before_publish(warehouse, base, change):
        raise OSError("A stop, made up for the test")

    def fail_after_publish(warehouse, base, change):
        original_publish(warehouse, base, change)
        fail_before_publish(warehouse, base, change)

    for i, failing_publish in enumerate([fail_after_publish, fail_before_publish]):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Warehouse, "_publish", failing_publish)
            deliver(job, events[i::3])
    assert_same_rows(
        read_result(deliver(job, events[2::3])).collect(),
        run_duckdb_query(small_data, get_statements()[name]),
    )


def test_late_and_duplicate_events_are_counted_once_by_event_date(deliver):
    insert_event = event(1, "insert", 0, sales=1.5)
    deliver(total_daily_sales, [insert_event] * 50 + [event(2, "insert", 24 * 400)])
    tables = deliver(
        total_daily_sales,
        [
            insert_event,
            event(3, "insert", 23.99, sales=2.0),
            event(4, "update", 1, sales=9.0),
        ],
    )
    expected = [
        (START_TIME.date(), 2, 3.5),
        (START_TIME.date() + timedelta(days=400), 1, None),
    ]
    assert (
        collect_sorted_rows(tables[DAILY_SALES], "booked_on", "lines", "total_sales")
        == expected
    )


def test_only_newer_change_restores_deleted_line(deliver):
    def apply_and_get_sales(*events):
        return collect_sorted_rows(
            jobs.current_lines(deliver(jobs.track_lines, list(events))).where(
                "row_id = 1"
            ),
            "sales",
        )

    unrelated_events = [event(100 + i, "insert", 0, row_id=100 + i) for i in range(7)]
    assert apply_and_get_sales(event(2, "delete", 5), *unrelated_events) == []
    assert (
        apply_and_get_sales(
            event(1, "insert", 0, sales=1.0), event(0, "update", 5, sales=2.0)
        )
        == []
    )
    assert apply_and_get_sales(event(3, "update", 5, sales=3.0)) == [(3.0,)]
    assert apply_and_get_sales(event(2, "delete", 5), event(9, "purge", 9)) == [(3.0,)]
    assert apply_and_get_sales(event(4, "delete", 6)) == []


def test_out_of_order_confirmations_match_within_seven_day_window(deliver):
    ship_event = partial(event, op="update", ship_date="soon")
    deliver(
        match_shipments,
        [
            ship_event(1, hours=168, row_id=1),
            ship_event(2, hours=168.001, row_id=2),
            ship_event(3, hours=9, row_id=3),
        ],
    )
    deliver(
        match_shipments,
        [event(10 + row_id, "insert", 0, row_id) for row_id in (1, 2, 3)],
    )
    deliver(match_shipments, [event(20, "delete", 1)])
    tables = deliver(
        match_shipments,
        [ship_event(4, hours=0, row_id=3), ship_event(5, hours=-1, row_id=2)],
    )
    assert collect_sorted_rows(PLACEMENTS.read(tables), "row_id", "confirmed_at") == [
        (1, START_TIME + timedelta(days=7)),
        (2, None),
        (3, START_TIME),
    ]


def test_late_event_updates_attributes_but_preserves_surrogate_key(
    spark, deliver, target
):
    existing_df = table(
        spark,
        "id_cliente long, cliente_ID string, nombre string, segmento string",
        [(7, "old", "Kept", None)],
    )
    existing_files = set(
        target.warehouse.replace({CUSTOMER.table: existing_df})[
            CUSTOMER.table
        ].inputFiles()
    )
    deliver(
        jobs.grow_customers,
        [event(1, "insert", 5, customer_id="new", customer_name="Later")],
    )
    late_events = [
        event(2, "update", 1, customer_id="new", segment="Earlier"),
        event(3, "insert", 0, customer_name="No ID"),
        event(4, "insert", 0, customer_id="old", customer_name="Ignored"),
    ]
    deliver(jobs.grow_customers, late_events)
    tables = deliver(
        jobs.grow_customers,
        [
            *late_events,
            event(5, "update", 3, customer_id="new", customer_name="Between"),
        ],
    )
    assert collect_sorted_rows(tables[CUSTOMER.table]) == [
        (7, "old", "Kept", None),
        (8, "new", None, "Earlier"),
        (9, None, "No ID", None),
    ]
    assert existing_files < set(tables[CUSTOMER.table].inputFiles())
    first_seen = collect_sorted_rows(
        jobs.added_customers(tables), "id_cliente", "first_seen_at"
    )
    assert first_seen == [(8, START_TIME + timedelta(hours=1)), (9, START_TIME)]


def test_feed_inserts_each_new_customer_once(either_session, awkward_data):
    expected = run_duckdb_query(
        awkward_data,
        """
        SELECT customer_id, customer_name, segment, changed_at
        FROM order_feed ANTI JOIN stored_customers ON cliente_id IS NOT DISTINCT FROM customer_id
        WHERE op IN ('insert', 'update')
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at, event_id) = 1
        """,
    )
    [(max_key,)] = run_duckdb_query(
        awkward_data, "SELECT max(id_cliente) FROM stored_customers"
    )
    new_customers = collect_sorted_rows(
        stream_dim_customer(either_session, awkward_data)
    )
    assert_same_rows([customer[1:] for customer in new_customers], expected)
    assert [customer[0] - max_key for customer in new_customers] == list(
        range(1, len(expected) + 1)
    )


def test_files_are_ingested_exactly_once(spark, tmp_path, target):
    inbox = tmp_path / "deliveries"
    write_export(inbox / "a [1].csv", LINES)
    write_export(inbox / "b 50%.csv", LINES, HEADER.lower())
    land_folder(spark, str(inbox), target, EXPORT, files_per_batch=1).awaitTermination()
    write_export(inbox / "c {*}.csv", LINES)
    for _ in range(2):
        land_folder(spark, str(inbox), target, EXPORT).awaitTermination()
    log = collect_sorted_rows(target.warehouse.read(FILE_LOG), "file_id", "status")
    assert [status for _, status in log] == ["loaded", "refused", "loaded"]
    assert collect_sorted_rows(
        target.warehouse.read(LANDED_LINES).groupBy("file_id").count()
    ) == [(log[0][0], 6), (log[2][0], 6)]
