"""Cleanse a source before loading, so that data entry errors do not create duplicate dimension members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import repair_encoding
from starloom.operators.dedup import keep_first
from starloom.operators.lookup import Lookup, join_lookups
from starloom.quality.spelling import find_spelling_variants
from starloom.retail.model import EXPORT, TEXT_COLUMNS
from starloom.sources.scratch import materialize

# Manually entered keys and labels, in which case and whitespace are not significant.
MANUAL_ENTRY_COLUMNS = ("customer_id", "product_id", "ship_mode", "city")


def cleanse_export(lines: DataFrame) -> DataFrame:
    """Fix encodings, spellings and postal codes in the export, then deduplicate its lines.

    Deduplication runs last, so it also removes lines that only become duplicates after cleansing.
    """
    repaired = materialize(
        repair_mojibake(lines.select("row_id", *EXPORT.names), TEXT_COLUMNS)
    )
    padded = restore_leading_zeros(repaired, "postal_code", within=["country", "state"])
    variants = materialize(
        find_spelling_variants(repaired, MANUAL_ENTRY_COLUMNS, "row_id")
    )
    return keep_first(
        standardize_spellings(padded, variants, MANUAL_ENTRY_COLUMNS),
        EXPORT.names,
        ["row_id"],
    )


def repair_mojibake(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repair UTF-8 values that were incorrectly decoded as Latin-1."""
    repaired = F.transform(
        F.array(*columns), lambda text: F.coalesce(repair_encoding(text), text)
    )
    unpacked = {name: F.get("_repaired", i) for i, name in enumerate(columns)}
    return df.withColumn("_repaired", repaired).withColumns(unpacked).drop("_repaired")


def restore_leading_zeros(
    df: DataFrame, code_col: str, within: Sequence[str]
) -> DataFrame:
    """Zero-pad numeric codes to their longest form per ``within`` group: 5408 becomes 05408 if the group has both."""
    unpadded_code = F.when(
        F.col(code_col).rlike(r"\A\d+\z"), F.ltrim(code_col, F.lit("0"))
    )
    widths = (
        df.withColumn("number", unpadded_code)
        .where(F.isnotnull("number"))
        .groupBy(*within, "number")
        .agg(
            F.min(F.length(code_col)).alias("shortest"),
            F.max(F.length(code_col)).alias("longest"),
        )
        .where("shortest < longest")
    )
    on = {**{name: name for name in within}, "number": unpadded_code}
    with_widths = join_lookups(
        df, Lookup(materialize(widths), on, {"_width": "longest"}, match_nulls=True)
    )
    return with_widths.withColumn(
        code_col, F.coalesce(F.lpad(code_col, F.col("_width"), "0"), code_col)
    ).drop("_width")


def standardize_spellings(
    df: DataFrame, variants: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace ``variants`` from `find_spelling_variants`, optionally reviewed first, with their standard spellings."""
    lookups = (
        Lookup(
            variants.where(F.col("column_name") == name),
            {"variant": name},
            {f"_{name}": "standard_spelling"},
        )
        for name in columns
    )
    standardized = {name: F.coalesce(f"_{name}", name) for name in columns}
    return join_lookups(df, *lookups).withColumns(standardized).select(*df.columns)
