"""Queries over the delivered CSV files in a data directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.deliveries.inspection import (
    count_null_tokens,
    find_duplicate_files,
    infer_types,
    parse_date_values,
)
from starloom.deliveries.staging import QUARANTINE, STAGING, stage_with_quarantine
from starloom.retail.model import EXPORT
from starloom.retail.tables import export_records, order_lines
from starloom.sources.csv_files import CsvFiles
from starloom.sources.csv_folder import read_csv_folder, write_csv_folder
from starloom.sources.scratch import scratch_path
from starloom.sources.warehouse import scratch_warehouse


def _files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles(export_records(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 23 fields of each data record as strings, resolved by its file's header.

    This is the raw data: nothing is trimmed or cast, and markers such as NA are preserved. A field is null only if it
    is empty, its header is missing or its record is truncated. ``line_no`` numbers each file's data records from 1.
    """
    files = _files(spark, data_dir)
    return files.with_line_numbers(files.text(replace(EXPORT, markers=("",))))


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column of each file from its values.

    Shows what a load without an explicit schema would do, such as reading postal codes as numbers. A column is long
    if all its fields are integers, double if all non-missing values are numeric, and string otherwise.
    """
    return infer_types(_files(spark, data_dir))


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the markers that the reader converts to null, by column.

    Check this before relying on the default markers, since NA may be a region or a name. Empty fields are reported
    as the empty string; fields missing from truncated records and extra fields beyond the header are not counted.
    """
    return count_null_tokens(_files(spark, data_dir))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order and ship date using the format of the first value in its file and column.

    Inferring the format per value would silently swap days and months. Instead, values that do not match their
    column's format are returned with a null ``parsed``.
    """
    return parse_date_values(_files(spark, data_dir), EXPORT)


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing headers and invalid record counts, and whether a load would accept it.

    A record may count under several error types. Short records and header-only files are harmless and pass validation.
    """
    files = _files(spark, data_dir)
    return files.check(files.typed(EXPORT), EXPORT).select(
        "file_id",
        "data_records",
        F.array_join("missing_headers", ",").alias("missing_headers"),
        "short_records",
        "long_records",
        "bad_number_records",
        "bad_date_records",
        (F.size("faults") == 0).alias("accepted"),
    )


def csv_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return every data record, with typed fields if valid or only a rejection reason if quarantined.

    Use this when a few invalid records should not block the rest of their file. The quarantine table also stores
    their raw bytes, so they can be corrected and resubmitted.
    """
    snapshot = stage_with_quarantine(
        _files(spark, data_dir), EXPORT, scratch_warehouse(spark)
    )
    return (
        snapshot[QUARANTINE]
        .drop("raw")
        .unionByName(snapshot[STAGING], allowMissingColumns=True)
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as Latin-1 CSV files and read it back, numbering rows by their position in the files.

    Shows that a CSV round trip preserves row order and content, with two exceptions: characters outside Latin-1
    become question marks, and empty strings and null markers become null.
    """
    lines_df = order_lines(spark, data_dir)
    csv_dir = scratch_path(spark, "csv")
    write_csv_folder(lines_df, csv_dir, EXPORT, order="row_id")
    return read_csv_folder(spark, csv_dir, EXPORT, lines_df.schema)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files that duplicate an earlier delivery and would load its sales twice.

    Each file is mapped to the earliest file with the same non-empty records in the same order. A file maps to itself
    unless ``is_resent`` is true.
    """
    return find_duplicate_files(_files(spark, data_dir))
