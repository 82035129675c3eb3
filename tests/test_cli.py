"""End-to-end CLI tests, from input files to published tables and printed reports."""

import json
from datetime import date, datetime
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from starloom import Warehouse
from starloom.cli import main
from starloom.registry import QUERIES
from starloom.streaming.feed import FEED_SCHEMA
from tests.exports import (
    LINES,
    EXPECTED_STAR,
    VISITS_MODEL,
    read_published_star,
    write_export,
)
from tests.support import collect_sorted_rows, table


@pytest.fixture
def destination(tmp_path):
    return str(tmp_path / "the warehouse")


@pytest.fixture
def warehouse(spark, destination):
    return Warehouse(spark, destination)


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command, asserts success and returns its stdout."""

    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def feed(spark, tmp_path):
    """Create a change feed directory containing two copies of the same insert event."""
    timestamps = dict.fromkeys(["changed_at", "sent_at"], datetime(2024, 1, 2, 12))
    insert = {
        "event_id": 1,
        "op": "insert",
        "row_id": 7,
        "customer_id": "C-2",
        "sales": 1.0,
        **timestamps,
    }
    table(spark, FEED_SCHEMA, [insert, insert]).write.parquet(str(tmp_path / "feed"))
    return tmp_path / "feed"


def test_build_creates_star_schema_from_json_model(
    run, tmp_path, destination, warehouse
):
    (tmp_path / "model.json").write_text(json.dumps(VISITS_MODEL))
    records = ["B,Bonn,2024/1/2,3,1.5", "A,Ulm,2024/1/1,4,NA"]
    source = write_export(
        tmp_path / "visits.csv", records, "Shop,Home Town,Seen,Guests,Width"
    )
    run("build", tmp_path / "model.json", source, destination)
    assert collect_sorted_rows(warehouse.read("shops")) == [
        (1, "B", "Bonn"),
        (2, "A", "Ulm"),
    ]
    assert collect_sorted_rows(warehouse.read("days")) == [
        (1, date(2024, 1, 1), 1),
        (2, date(2024, 1, 2), 2),
    ]
    assert collect_sorted_rows(warehouse.read("visits")) == [
        (1, 2, "3", 1.5),
        (2, 1, "4", None),
    ]


def test_refresh_reports_row_counts_and_missing_columns(
    run, tmp_path, destination, capsys
):
    report = run(
        "refresh",
        write_export(tmp_path / "sales.csv"),
        destination,
        "--table",
        "d_cliente",
    )
    assert list(json.loads(report).values()) == ["d_cliente", 6, 3, 3]
    assert (
        main(["refresh", write_export(tmp_path / "bad.csv", [], "Sales"), destination])
        == 1
    )
    assert "Customer ID" in capsys.readouterr().err


def test_load_maintenance_and_reporting_end_to_end(
    run, tmp_path, feed, destination, warehouse
):
    run("refresh", write_export(tmp_path / "sales.csv"), destination)
    assert read_published_star(warehouse) == EXPECTED_STAR
    changes = write_export(tmp_path / "changes.csv", LINES[:2])
    assert (
        json.loads(
            run(
                "merge",
                changes,
                destination,
                "--table",
                "d_cliente",
                "--mode",
                "upsert",
            )
        )["members"]
        == 3
    )
    assert "J. Núñez" in run("show", destination, "d_cliente")
    assert [
        json.loads(run("increment", feed, destination))["rows_appended"]
        for _ in range(2)
    ] == [1, 0]
    assert json.loads(run("merge-duplicates", destination)) == {"members_removed": 0}
    run("adopt-orphans", destination)
    run("query", "fact_orphan_check", destination, "--destination", destination)
    assert (
        collect_sorted_rows(
            warehouse.read("fact_orphan_check"), "facts", "null_facts", "orphan_facts"
        )
        == [(7, 0, 0)] * 6
    )
    run("merge-duplicates", destination)
    run("release-orphans", destination)
    assert warehouse.read("h_ventas").where("id_fecha_envio IS NULL").count() == 2
    assert (
        json.loads(run("sample", destination, tmp_path / "copy", "--fraction", 1))[
            "rows_loaded"
        ]
        == 7
    )
    assert "h_ventas" in run("superseded", destination)


def test_full_refresh_allows_feed_replay_with_legacy_postal_codes(
    run, tmp_path, feed, destination, warehouse
):
    export = write_export(tmp_path / "sales.csv", LINES[:4])
    for table_args in ([], [], ["--table", "h_ventas"]):
        run("refresh", export, destination, "--legacy-postal", *table_args)
        assert (
            json.loads(run("increment", feed, destination, "--legacy-postal"))[
                "rows_appended"
            ]
            == 1
        )
        assert warehouse.read("h_ventas").count() == 5
    run("merge", export, destination, "--table", "d_ubic_geo", "--legacy-postal")
    assert collect_sorted_rows(warehouse.read("d_ubic_geo"), "codigo_postal") == [
        ("5408.0",),
        ("nan",),
        ("nan",),
    ]


def test_locate_lists_current_data_directories(spark, run, destination, warehouse):
    warehouse.replace({"a": spark.range(5)})
    with warehouse.change() as change:
        change.replace("a", spark.range(2))
        change.append("a", spark.range(1))
    folders = json.loads(run("locate", destination))["a"]
    assert [pq.read_table(urlparse(folder).path).num_rows for folder in folders] == [
        2,
        1,
    ]


def test_stage_files_quarantines_invalid_records(run, tmp_path, destination):
    write_export(
        tmp_path / "inbox" / "1.csv", [*LINES[:2], LINES[0].replace("100.5", "lots")]
    )
    reports = run("stage-files", tmp_path / "inbox", destination).splitlines()
    assert [json.loads(report)["rows_loaded"] for report in reports] == [2, 1]


def test_stream_processes_available_files_and_stops(
    run, tmp_path, feed, destination, warehouse
):
    run("stream", feed, destination, tmp_path / "checkpoint", "--job", "lines")
    assert collect_sorted_rows(warehouse.read("line_events"), "row_id", "sales") == [
        (7, 1.0)
    ]


def test_list_shows_every_query_with_description(run):
    entries = [line.split(maxsplit=1) for line in run("list").splitlines()]
    assert [name for name, _ in entries] == list(QUERIES)
    assert all(description.endswith(".") for _, description in entries)
    assert run("describe", entries[0][0]).startswith(entries[0][1])


def test_exports_are_combined_published_at_fixed_paths_and_archived(
    spark, run, tmp_path, destination
):
    first = write_export(tmp_path / "first.csv", LINES[:4])
    late_lines = [LINES[4].replace("02-29-2012", "29-Feb-2012")]
    second = write_export(tmp_path / "second.csv", late_lines, line_end="\r")
    report = run(
        "gather",
        first,
        second,
        f"fixed:{destination}",
        "--style-of",
        second,
        "d-MMM-yyyy",
    )
    assert list(json.loads(report).values()) == ["typed_lines", 5, 5, 5]
    run("refresh", f"{destination}/current/typed_lines", destination)
    assert (
        json.loads(
            run("archive", destination, tmp_path / "archive", "--before", "2014-01-01")
        )["rows_archived"]
        == 3
    )
    paths = json.loads(run("paths", destination))
    assert set(paths) == set(EXPECTED_STAR)
    assert pq.read_table(urlparse(paths["h_ventas"]).path)["orden_ID"].to_pylist() == [
        "O-1",
        "O-1",
    ]


def test_journal_command_is_idempotent(run, small_data, feed, destination):
    reports = (
        run("journal", f"{small_data}/order_lines.parquet", feed, destination)
        for _ in range(2)
    )
    assert [json.loads(report)["rows_appended"] > 0 for report in reports] == [
        True,
        False,
    ]
