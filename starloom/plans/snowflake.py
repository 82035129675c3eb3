"""Normalize a hierarchy into one table per level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import map_concurrently
from starloom.operators.dedup import keep_first
from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.ordering import add_row_numbers
from starloom.sources.scratch import materialize


def build_snowflake_levels(
    source: DataFrame, levels: Sequence[str], position_col: str
) -> dict[str, DataFrame]:
    """Build a ``(member_key, parent_key, member_name)`` table for each hierarchy level, starting at the root.

    A member is identified by its full path, so the same name under two parents gives two members. Null is treated as
    a regular name. Keys are assigned per level in order of first appearance. The source is scanned once.
    """
    leaves = materialize(
        keep_first(source.select(*levels, position_col), levels, [position_col])
    )

    def build_level(depth: int) -> DataFrame:
        path = levels[: depth + 1]
        return add_row_numbers(
            keep_first(leaves.select(*path, position_col), path, [position_col]),
            [position_col],
            "member_key",
        )

    members = map_concurrently(source.sparkSession, build_level, range(len(levels)))
    level_dfs = [members[0].withColumn("parent_key", F.lit(None).cast("long"))]
    for depth in range(1, len(levels)):
        parent_lookup = Lookup(
            members[depth - 1],
            levels[:depth],
            {"parent_key": "member_key"},
            match_nulls=True,
        )
        level_dfs.append(join_lookups(members[depth], parent_lookup))
    return {
        level: df.select("member_key", "parent_key", F.col(level).alias("member_name"))
        for level, df in zip(levels, level_dfs)
    }
