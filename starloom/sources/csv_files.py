"""Read multiple CSV files at once, each with its own header and date formats.

The input is a table of ``(file_id, record_no, raw)`` records. File metadata is joined to the records with a
skew-aware lookup, and records are numbered per block, so no task has to hold an entire file.
"""

from __future__ import annotations

from collections.abc import Collection
from copy import copy
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import first_fitting_style, parse_date
from starloom.functions.fields import (
    NULL_MARKERS,
    null_if_marker,
    parse_number,
    parse_whole_number,
    split_record,
)
from starloom.functions.flags import true_condition_names
from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.ordering import add_row_numbers
from starloom.sources.scratch import materialize, materialize_observed

# A block spans 2^15 record numbers, which is about 10 MB of a sales export.
_BLOCK_BITS = 15
# Leading records sampled per file to detect date formats. A column's first non-null value is almost always among them.
_TOP_RECORDS = 16
# Estimated size of the per-file metadata joined to records: file name, column indexes and date formats.
_FILE_ROW_BYTES = 512
# Memory overhead per string array element, excluding its characters.
_ELEMENT_BYTES = 16

# Record validation errors, most severe first. The first two apply to the entire file.
ERROR_TYPES = ("missing_header", "unclosed_quote", "too_long", "bad_number", "bad_date")


@dataclass(frozen=True)
class Field:
    """A required CSV column: its source header, target column name and data type."""

    header: str
    name: str
    kind: Literal["string", "date", "long", "double"] = "string"


@dataclass(frozen=True)
class Layout:
    """CSV schema and parsing options: required columns, null markers and date format (auto-detected if unset).

    ``lenient_numbers`` allows spaces around numbers and, for integers, zeros after a decimal point.
    """

    fields: tuple[Field, ...]
    markers: tuple[str, ...] = NULL_MARKERS
    date_style: str | None = None
    lenient_numbers: bool = False

    @property
    def names(self) -> list[str]:
        """The target column names."""
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        """The required headers."""
        return [field.header for field in self.fields]

    def names_of(self, *data_types: str) -> list[str]:
        """Return the names of the columns with the given data types."""
        return [field.name for field in self.fields if field.kind in data_types]

    def only(self, names: Collection[str]) -> Layout:
        """Return a copy of the layout restricted to the given columns."""
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in names)
        )


class CsvFiles:
    """A batch of ``count`` CSV files. Each file's first non-empty record is its header, and later records are data."""

    def __init__(self, records: DataFrame):
        has_content = ~F.equal_null(F.length("raw"), F.lit(0))
        self._records = records.select("file_id", "record_no", "raw").where(has_content)
        self._blocks = materialize(_summarize_blocks(records, has_content))
        header_bytes = F.zeroifnull(
            F.sum(F.length("raw_header") + F.size("header") * _ELEMENT_BYTES)
        )
        self._files, metrics = materialize_observed(
            _summarize_files(self._blocks), F.count("*"), header_bytes
        )
        self.count, self._header_bytes = metrics

    def files(self) -> DataFrame:
        """Return each file's ``header``, ``raw_header``, count of non-empty ``records`` and ``unclosed_quote`` flag."""
        return self._files.drop("header_no")

    def where(self, condition: Column) -> CsvFiles:
        """Filter files by a condition on their row in `files`. Records of excluded files are never parsed."""
        filtered = copy(self)
        filtered._files = self._files.where(condition)
        return filtered

    def data_records(self) -> DataFrame:
        """Return the data records, both as ``raw`` text and as a ``fields`` array."""
        return self._data_records(self._files.select("file_id", "header_no")).drop(
            "header_no"
        )

    def with_headers(self, df: DataFrame) -> DataFrame:
        """Join each row to its file's ``header``, broadcasting only if the headers' measured in-memory size allows."""
        return join_lookups(
            df,
            Lookup(
                self._files, ["file_id"], ["header"], counted_bytes=self._header_bytes
            ),
        )

    def with_line_numbers(self, df: DataFrame) -> DataFrame:
        """Replace ``record_no`` with a 1-based ``line_no`` per file. ``df`` must have one row per data record."""
        records_before = F.sum("size").over(
            Window.partitionBy("file_id").orderBy("block")
        ) - F.col("size")
        data_records_before = F.greatest(records_before - 1, F.lit(0))
        offsets = self._blocks.select(
            "file_id", "block", data_records_before.alias("lines_before")
        )
        block_row_number = F.row_number().over(
            Window.partitionBy("file_id", "block").orderBy("record_no")
        )
        with_offsets = _assign_blocks(df).join(offsets, ["file_id", "block"], "left")
        line_no = (F.col("lines_before") + block_row_number).alias("line_no")
        return with_offsets.select(
            *(line_no if name == "record_no" else name for name in df.columns)
        )

    def text(self, layout: Layout) -> DataFrame:
        """Return the layout's columns as strings. Missing columns, missing trailing fields and null markers are null."""
        return self._text(self._files, layout).select(
            "file_id", "record_no", *layout.names
        )

    def text_with_styles(self, layout: Layout) -> DataFrame:
        """Like `text`, plus a `style_column` per date column with the first format matching its first non-null value."""
        records = self._text(self._styled_files(layout), layout)
        return records.select(
            "file_id",
            "record_no",
            *layout.names,
            *map(style_column, layout.names_of("date")),
        )

    def typed(self, layout: Layout) -> DataFrame:
        """Parse the data records into the layout's types, with flags for each of `ERROR_TYPES` and ``too_short``."""
        parsed = {
            field.name: _parse_field(field, layout)
            for field in layout.fields
            if field.kind != "string"
        }
        records = self._text(self._styled_files(layout), layout)
        return records.withColumns(
            {f"{name}_parsed": value for name, value in parsed.items()}
        ).select(
            "file_id",
            "record_no",
            "raw",
            "missing_header",
            "unclosed_quote",
            (F.size("fields") < F.col("width")).alias("too_short"),
            (F.size("fields") > F.col("width")).alias("too_long"),
            _any_parse_failed(layout.names_of("long", "double")).alias("bad_number"),
            _any_parse_failed(layout.names_of("date")).alias("bad_date"),
            *(
                F.col(f"{name}_parsed").alias(name) if name in parsed else name
                for name in layout.names
            ),
        )

    def check(self, typed_records: DataFrame, layout: Layout) -> DataFrame:
        """Validate each file, returning its invalid record counts and its rejection reasons in ``faults``."""
        counts = typed_records.groupBy("file_id").agg(
            F.count("*").alias("data_records"),
            F.count_if("too_short").alias("short_records"),
            F.count_if("too_long").alias("long_records"),
            F.count_if("bad_number").alias("bad_number_records"),
            F.count_if("bad_date").alias("bad_date_records"),
        )
        files = self._files.select(
            "file_id",
            "unclosed_quote",
            missing_headers(layout).alias("missing_headers"),
        )
        errors = true_condition_names(
            missing_header=F.size("missing_headers") > 0,
            unclosed_quote=F.col("unclosed_quote"),
            too_long=F.col("long_records") > 0,
            bad_number=F.col("bad_number_records") > 0,
            bad_date=F.col("bad_date_records") > 0,
        )
        return (
            files.join(counts, "file_id", "left")
            .fillna(0)
            .withColumn("faults", errors)
            .drop("unclosed_quote")
        )

    def _data_records(self, files: DataFrame) -> DataFrame:
        """Return the data records of the given files only, joined with their file metadata."""
        metadata_cols = files.drop("file_id").columns
        size_bytes = self.count * _FILE_ROW_BYTES
        records = join_lookups(
            self._records,
            Lookup(files, ["file_id"], metadata_cols, counted_bytes=size_bytes),
        )
        return records.where("record_no > header_no").withColumn(
            "fields", split_record("raw")
        )

    def _text(self, files: DataFrame, layout: Layout) -> DataFrame:
        indexes = F.transform(
            F.lit(layout.headers),
            lambda name: F.array_position("header", name).cast("int") - 1,
        )
        files = files.withColumns(
            {
                "places": indexes,
                "width": F.size("header"),
                "missing_header": F.array_contains(indexes, -1),
            }
        )
        values = F.transform(
            "places",
            lambda index: null_if_marker(F.get("fields", index), layout.markers),
        )
        records = self._data_records(files.drop("header", "raw_header")).withColumn(
            "values", values
        )
        return records.withColumns(
            {name: F.get("values", index) for index, name in enumerate(layout.names)}
        )

    def _styled_files(self, layout: Layout) -> DataFrame:
        """Add each date column's format to the file metadata.

        A file is scanned in full only if one of its date columns has no value in the leading records.
        """
        files = self._files
        date_layout = layout.only(layout.names_of("date"))
        if layout.date_style or not date_layout.fields:
            return files.withColumns(
                {
                    style_column(name): F.lit(layout.date_style)
                    for name in date_layout.names
                }
            )
        in_sample = F.try_subtract("record_no", "header_no") <= _TOP_RECORDS
        sample_results = _detect_date_styles(
            files, self._text(files, date_layout).where(in_sample), date_layout.names
        )
        unresolved = sample_results.where("lacks_dates").select(*files.columns)
        if unresolved.isEmpty():
            return sample_results
        full_scan_results = _detect_date_styles(
            unresolved, self._text(unresolved, date_layout), date_layout.names
        )
        return sample_results.where("NOT lacks_dates").union(full_scan_results)


def with_arrival_position(
    records: DataFrame,
    files: DataFrame,
    position_col: str,
    max_files: int | None = None,
) -> DataFrame:
    """Return the records of the given files with a ``position_col`` that increases by file ID, then record number.

    The position is a single wide decimal rather than a struct, because Spark can use hash aggregation for numbers
    but falls back to sort aggregation for structs.
    """
    numbered_files = add_row_numbers(
        files.select("file_id"), ["file_id"], "file_no", most_rows=max_files
    )
    offsets = Lookup(
        numbered_files,
        ["file_id"],
        {position_col: F.expr(f"CAST(file_no AS DECIMAL(15, 0)) * {2**64}")},
    )
    with_offsets = join_lookups(records, offsets).where(F.isnotnull(position_col))
    return with_offsets.withColumn(
        position_col, F.col(position_col) + F.col("record_no")
    )


def style_column(name: str) -> str:
    """Return the name of the column that holds a date column's format."""
    return f"{name}_style"


def missing_headers(layout: Layout) -> Column:
    """Return a sorted array of the required headers missing from the ``header`` column."""
    return F.sort_array(F.array_except(F.lit(layout.headers), "header"))


def _assign_blocks(records: DataFrame) -> DataFrame:
    return records.withColumn("block", F.shiftright("record_no", _BLOCK_BITS))


def _summarize_blocks(records: DataFrame, has_content: Column) -> DataFrame:
    position = F.when(has_content, F.col("record_no"))
    return (
        _assign_blocks(records)
        .groupBy("file_id", "block")
        .agg(
            F.count(position).alias("size"),
            F.min(position).alias("first_no"),
            F.min_by("raw", position).alias("first_raw"),
            F.bool_or(F.isnull("raw")).alias("unfinished"),
        )
    )


def _summarize_files(blocks: DataFrame) -> DataFrame:
    files = blocks.groupBy("file_id").agg(
        F.sum("size").alias("records"),
        F.min("first_no").alias("header_no"),
        F.min_by("first_raw", "first_no").alias("raw_header"),
        F.bool_or("unfinished").alias("unclosed_quote"),
    )
    return files.withColumn("header", F.coalesce(split_record("raw_header"), F.array()))


def _detect_date_styles(
    files: DataFrame, records: DataFrame, date_cols: list[str]
) -> DataFrame:
    """Detect each file's date formats from the first non-null value of each date column in ``records``.

    ``lacks_dates`` flags files that have data records but where no value was found for at least one date column.
    """
    first_value_aggs = (
        F.min_by(name, F.when(F.isnotnull(name), F.col("record_no"))).alias(name)
        for name in date_cols
    )
    first_values = records.groupBy("file_id").agg(*first_value_aggs)
    date_formats = (
        first_fitting_style(name).alias(style_column(name)) for name in date_cols
    )
    lacks_dates = (
        reduce(or_, map(F.isnull, date_cols)) & (F.col("records") > 1)
    ).alias("lacks_dates")
    return materialize(
        files.join(first_values, "file_id", "left").select(
            *files.columns, *date_formats, lacks_dates
        )
    )


def _parse_field(field: Field, layout: Layout) -> Column:
    text = F.col(field.name)
    if field.kind == "long":
        return parse_whole_number(text, layout.lenient_numbers)
    if field.kind == "double":
        return parse_number(text, layout.lenient_numbers)
    return parse_date(
        text, layout.date_style or F.col(style_column(field.name)), allow_time=True
    )


def _any_parse_failed(names: list[str]) -> Column:
    return reduce(
        or_,
        (F.isnotnull(name) & F.isnull(f"{name}_parsed") for name in names),
        F.lit(False),
    )
