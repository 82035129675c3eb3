"""Self-join on a blocking key, splitting skewed blocks across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.sizing import get_shuffle_partitions
from starloom.sources.scratch import materialize_counted

TILE_SIZE = 512


def self_join_within_blocks(
    df: DataFrame, block_cols: Sequence[str], tile_size: int = TILE_SIZE
) -> DataFrame:
    """Join each row to every row in its block, including itself. Non-key columns get the suffixes ``_1`` and ``_2``.

    A block of more than ``tile_size`` rows is salted into a grid of tiles of about that size, which are distributed
    across tasks. ``df`` is read three times, and the caller's filter is pushed down into the join.
    """
    value_cols = df.drop(*block_cols).columns
    join_keys = [*block_cols, "_tile_1", "_tile_2"]
    grid_sizes = df.groupBy(*block_cols).agg(
        F.ceil(F.count("*") / tile_size).cast("int").alias("_side")
    )
    skewed_blocks, skewed_count = materialize_counted(grid_sizes.where("_side > 1"))
    grid_size = F.coalesce("_side", F.lit(1)) if skewed_count else F.lit(1)
    sized_df = (
        join_lookups(df, Lookup(skewed_blocks, block_cols, ["_side"]))
        if skewed_count
        else df
    )

    def salt_join_side(side: int, other_side: int) -> DataFrame:
        return sized_df.select(
            *block_cols,
            F.pmod(F.xxhash64(*value_cols), grid_size)
            .cast("int")
            .alias(f"_tile_{side}"),
            F.explode(F.sequence(F.lit(0), grid_size - 1)).alias(f"_tile_{other_side}"),
            *(F.col(name).alias(f"{name}_{side}") for name in value_cols),
        ).repartition(get_shuffle_partitions(df.sparkSession), *join_keys)

    return (
        salt_join_side(1, 2)
        .join(salt_join_side(2, 1).hint("merge"), join_keys)
        .drop("_tile_1", "_tile_2")
    )
