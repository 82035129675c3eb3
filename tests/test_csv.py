"""Tests for CSV record ordering and for reading and writing CSV directories."""

import csv
import gzip
import io
import random
from datetime import date
from pathlib import Path

import pytest

from starloom import SourceError
from starloom.deliveries.queries import csv_round_trip
from starloom.functions.fields import NULL_MARKERS
from starloom.retail.model import EXPORT
from starloom.retail.tables import order_lines
from starloom.sources.csv_files import with_arrival_position
from starloom.sources.csv_folder import read_csv_folder, write_csv_folder
from tests.exports import write_export
from tests.support import run_duckdb_query, collect_sorted_rows, table


def test_arrival_order_is_preserved_for_extreme_record_numbers(spark):
    keys = [
        (file_id, record_no)
        for file_id in (-5, 0, 2**62)
        for record_no in (-(2**63), -1, 0, 2**63 - 1)
    ]
    df = table(spark, "file_id long, record_no long", keys[::-1])
    result_df = with_arrival_position(
        df, df.select("file_id").distinct().where("file_id != 0"), "position"
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(result_df, "position", "file_id", "record_no")
    ] == keys[:4] + keys[8:]


def test_csv_round_trip_preserves_row_order(either_session, awkward_data):
    def normalize_value(value):
        if not isinstance(value, str):
            return value
        return (
            None
            if value in NULL_MARKERS
            else value.encode("latin-1", "replace").decode("latin-1")
        )

    lines = run_duckdb_query(
        awkward_data, "SELECT * EXCLUDE (row_id) FROM order_lines ORDER BY row_id"
    )
    expected = [
        (row_id, *map(normalize_value, line))
        for row_id, line in enumerate(lines, start=1)
    ]
    assert collect_sorted_rows(csv_round_trip(either_session, awkward_data)) == expected


def test_written_files_are_plain_latin_1_csv(spark, small_data, tmp_path):
    write_csv_folder(
        order_lines(spark, small_data),
        str(tmp_path / "out"),
        EXPORT,
        "row_id",
        records_per_file=100,
    )
    states = []
    for path in sorted(Path(tmp_path / "out").glob("*.csv")):
        header, *records = csv.reader(
            io.StringIO(path.read_bytes().decode("latin-1"), newline="")
        )
        assert header == EXPORT.headers and len(records) <= 100
        states += [record[header.index("State")] for record in records]
    assert states == [
        state or ""
        for state, in run_duckdb_query(
            small_data, "SELECT state FROM order_lines ORDER BY row_id"
        )
    ]


def test_read_csv_folder_resolves_columns_by_header(spark, small_data, tmp_path):
    write_export(tmp_path / "a.csv", ["1.5,x,007", "2,y,NA"], "Sales,Note,Order ID")
    schema = order_lines(spark, small_data).schema
    result_df = read_csv_folder(
        spark, str(tmp_path), EXPORT.only(["order_id", "sales"]), schema
    )
    assert collect_sorted_rows(result_df) == [(1, "007", 1.5), (2, None, 2.0)]
    with pytest.raises(SourceError, match="Profit"):
        read_csv_folder(spark, str(tmp_path), EXPORT, schema)
