"""Detect causes of duplicate dimension members: encoding errors, spelling variants and customers with multiple IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import fold_spelling, repair_encoding
from starloom.operators.components import find_connected_components
from starloom.operators.lookup import Lookup, join_lookups
from starloom.sources.scratch import materialize


def find_mojibake(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find UTF-8 values that were decoded as Latin-1, and return each with its repaired text and line count."""
    unpivoted = df.unpivot([], list(columns), "column_name", "garbled")
    repaired = unpivoted.withColumn("repaired", repair_encoding("garbled")).where(
        F.isnotnull("repaired")
    )
    return repaired.groupBy("column_name", "garbled", "repaired").agg(
        F.count("*").alias("lines")
    )


def find_spelling_variants(
    df: DataFrame, columns: Sequence[str], order_col: str
) -> DataFrame:
    """Map case and whitespace variants to their most frequent spelling, breaking ties by first occurrence."""
    spellings = materialize(
        df.unpivot(order_col, list(columns), "column_name", "variant")
        .where(F.isnotnull("variant"))
        .groupBy("column_name", "variant")
        .agg(F.count("*").alias("lines"), F.min(order_col).alias("first_seen"))
        .withColumn("folded", fold_spelling("variant"))
    )
    canonical = spellings.groupBy("column_name", "folded").agg(
        F.min_by("variant", F.struct(-F.col("lines"), "first_seen")).alias(
            "standard_spelling"
        ),
        F.count("*").alias("size"),
    )
    mapped = join_lookups(
        spellings,
        Lookup(
            canonical.where("size > 1"),
            ["column_name", "folded"],
            ["standard_spelling"],
        ),
    )
    return mapped.where("variant != standard_spelling").select(
        "column_name", "variant", "standard_spelling", "lines"
    )


def group_identities(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Group IDs transitively by shared names, and return each ID with its group's smallest ID and size.

    IDs that share a name are linked to the smallest one rather than pairwise, so a common name adds one edge per ID.
    """
    id_name_pairs = materialize(
        df.select(id_col, name_col).where(F.isnotnull(id_col)).distinct()
    )
    named_ids = id_name_pairs.where(F.col(name_col) != "")
    shared_names = (
        named_ids.groupBy(name_col)
        .agg(F.min(id_col).alias("anchor"), F.count("*").alias("ids"))
        .where("ids > 1")
    )
    components = find_connected_components(
        join_lookups(named_ids, Lookup(shared_names, [name_col], ["anchor"]))
        .select(id_col, "anchor")
        .dropna()
    )
    ids_with_roots = (
        id_name_pairs.select(id_col)
        .distinct()
        .join(components, F.col(id_col) == F.col("node"), "left")
    )
    id_groups = ids_with_roots.select(
        id_col, F.coalesce("root", id_col).alias("group_id")
    )
    size_lookup = Lookup(
        components.groupBy("root").count(),
        {"root": "group_id"},
        {"group_size": F.col("count") + 1},
    )
    return join_lookups(id_groups, size_lookup).fillna(1, ["group_size"])
