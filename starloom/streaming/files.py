"""Ingest CSV files as they arrive, processing each file exactly once."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.csv_files import CsvFiles, Layout, missing_headers
from starloom.sources.csv_records import read_records
from starloom.sources.warehouse import StagedChange
from starloom.streaming.batches import StreamTarget, start_stream

LANDED_LINES = "landed_lines"
FILE_LOG = "file_log"

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def land_folder(
    spark: SparkSession,
    input_path: str,
    target: StreamTarget,
    layout: Layout,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Watch a folder for CSV files and ingest them as `land_records` does. Files must be complete when moved in.

    The stream carries only file paths, at most ``files_per_batch`` per micro-batch. The files are then read in splits,
    so that a large file is processed by multiple tasks.
    """

    def ingest_batch(change: StagedChange, batch: DataFrame) -> None:
        if paths := [_escape_glob(file.path) for file in batch.collect()]:
            _land_files(change, CsvFiles(read_records(spark, paths)), layout)

    file_stream = spark.readStream.load(
        input_path, "binaryFile", _FILE_SCHEMA, maxFilesPerTrigger=files_per_batch
    )
    return start_stream(file_stream.select("path"), target, ingest_batch)


def land_records(
    records: DataFrame, target: StreamTarget, layout: Layout
) -> StreamingQuery:
    """Ingest a stream of ``(file_id, record_no, raw)`` records in which each file arrives in a single micro-batch.

    Data records from valid files are appended to `LANDED_LINES` as strings. Files with missing required headers or an
    unclosed quote are rejected. One row per file is appended to `FILE_LOG` in the same commit.
    """
    return start_stream(
        records,
        target,
        lambda change, batch: _land_files(change, CsvFiles(batch), layout),
    )


def _land_files(change: StagedChange, files: CsvFiles, layout: Layout) -> None:
    is_valid = (F.size(missing_headers(layout)) == 0) & ~F.col("unclosed_quote")
    file_log_df = files.files().select(
        "file_id",
        F.when(is_valid, "loaded").otherwise("refused").alias("status"),
        missing_headers(layout).alias("missing_headers"),
        "unclosed_quote",
    )
    change.append(LANDED_LINES, files.where(is_valid).text(layout))
    change.append(FILE_LOG, file_log_df)


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
