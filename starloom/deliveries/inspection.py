"""Profile delivered files: column types, null markers, date formats and duplicate files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import parse_date
from starloom.functions.fields import NULL_MARKERS, parse_number, parse_whole_number
from starloom.operators.lookup import Lookup, join_lookups
from starloom.sources.csv_files import CsvFiles, Layout, style_column
from starloom.sources.scratch import materialize

_DIGEST_LANES = 4
_HEX_DIGITS_PER_LANE = 15


def infer_types(files: CsvFiles) -> DataFrame:
    """Return the inferred type and missing-value count for each column of each file.

    Integer columns with missing values become doubles, as in DataFrame libraries without nullable integers.
    """
    fields_df = files.data_records().select(
        "file_id", F.posexplode("fields").alias("place", "field")
    )
    field = F.col("field")
    counts_df = (
        fields_df.where(~field.isin(*NULL_MARKERS))
        .groupBy("file_id", "place")
        .agg(
            F.count("*").alias("values"),
            F.count(parse_whole_number(field)).alias("whole_numbers"),
            F.count(parse_number(field)).alias("numbers"),
        )
    )
    columns_df = files.files().select(
        "file_id",
        (F.col("records") - 1).alias("data_records"),
        F.posexplode("header").alias("place", "column_name"),
    )
    inferred_type = (
        F.when(F.col("data_records") == 0, "string")
        .when(F.col("whole_numbers") == F.col("data_records"), "long")
        .when(F.col("numbers") == F.col("values"), "double")
        .otherwise("string")
    )
    return (
        columns_df.join(counts_df, ["file_id", "place"], "left")
        .fillna(0)
        .select(
            "file_id",
            (F.col("place") + 1).cast("long").alias("column_no"),
            "column_name",
            inferred_type.alias("inferred_type"),
            (F.col("data_records") - F.col("values")).alias("missing_values"),
        )
    )


def count_null_tokens(files: CsvFiles) -> DataFrame:
    """Count occurrences and distinct files per column and null marker. A marker such as NA may be a valid code."""
    tokens_df = files.data_records().select(
        "file_id", F.posexplode("fields").alias("place", "token")
    )
    return (
        files.with_headers(tokens_df.where(F.col("token").isin(*NULL_MARKERS)))
        .where(F.col("place") < F.size("header"))
        .groupBy(F.get("header", "place").alias("column_name"), "token")
        .agg(F.count("*").alias("fields"), F.count_distinct("file_id").alias("files"))
    )


def parse_date_values(files: CsvFiles, layout: Layout) -> DataFrame:
    """Return each date string with the format of its file and column, and the parsed date (null if invalid)."""
    date_layout = layout.only(layout.names_of("date"))
    date_structs = (
        F.struct(
            F.lit(field.header).alias("column_name"),
            F.col(field.name).alias("date_text"),
            F.col(style_column(field.name)).alias("style"),
        )
        for field in date_layout.fields
    )
    records_df = files.with_line_numbers(files.text_with_styles(date_layout))
    dates_df = records_df.select("file_id", "line_no", F.inline(F.array(*date_structs)))
    parsed_date = parse_date("date_text", F.col("style"), allow_time=True)
    return dates_df.where(F.isnotnull("date_text")).withColumn("parsed", parsed_date)


def find_duplicate_files(files: CsvFiles) -> DataFrame:
    """Map each file to the earliest file that has the same records in the same order.

    Files are compared by header, record count and a 240-bit digest that sums the SHA-256 hashes of numbered records.
    Line numbers make the digest order-sensitive, and summing allows partial aggregation across a large file's tasks.
    """
    hashes_df = files.data_records().select(
        "file_id", "record_no", F.sha2("raw", 256).alias("hash")
    )
    numbered_df = files.with_line_numbers(hashes_df).withColumn(
        "hash", F.sha2(F.concat_ws(":", "line_no", "hash"), 256)
    )
    hash_chunks = (
        F.conv(
            F.substring("hash", 1 + i * _HEX_DIGITS_PER_LANE, _HEX_DIGITS_PER_LANE),
            16,
            10,
        ).cast("decimal(28,0)")
        for i in range(_DIGEST_LANES)
    )
    digests_df = numbered_df.groupBy("file_id").agg(
        F.concat_ws(":", *map(F.sum, hash_chunks)).alias("digest")
    )
    dedup_keys = ["raw_header", "records", "digest"]
    fingerprints_df = materialize(
        files.files().join(digests_df, "file_id", "left").select("file_id", *dedup_keys)
    )
    originals_df = fingerprints_df.groupBy(*dedup_keys).agg(
        F.min("file_id").alias("original_file_id")
    )
    matched_df = join_lookups(
        fingerprints_df,
        Lookup(originals_df, dedup_keys, ["original_file_id"], match_nulls=True),
    )
    is_duplicate = F.col("original_file_id") != F.col("file_id")
    return matched_df.select(
        "file_id", "records", "original_file_id", is_duplicate.alias("is_resent")
    )
