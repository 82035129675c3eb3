"""Find all string pairs within edit distance 2 without a cross join.

Strings are blocked so that every matching pair shares a block, and are only compared within blocks.

- Short strings use symmetric deletion: two matching strings become equal after deleting up to two characters from each.
  Each deletion variant is a blocking key. All strings in such a block are similar, so the number of comparisons scales
  with the output size.
- The number of deletion variants is quadratic in the length, so long strings are split into four segments. Two edits
  leave two segments intact, and those form the blocking key. Strings in an oversized block differ only in the other two
  segments. That remainder, stripped of the block's common prefix and suffix, is blocked again in the same way until the
  block is small or the remainder is short.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.blocks import self_join_within_blocks
from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.sizing import repartition_if_small
from starloom.sources.scratch import materialize

MAX_DISTANCE = 2
# Up to this block size, pairwise comparison is cheaper than another round of blocking.
SMALL_BLOCK_SIZE = 256
_SHORT_LENGTH = 24
_NUM_SEGMENTS = 4

# Possible length differences of the two edited segments, relative to a match of equal or shorter total length.
_LENGTH_DELTAS = ((0, 0), (1, -1), (-1, 1), (1, 0), (0, 1), (1, 1), (2, 0), (0, 2))


def find_near_matches(df: DataFrame, small_block: int = SMALL_BLOCK_SIZE) -> DataFrame:
    """Return ``(smaller, larger, distance)`` matches among the distinct non-null values of a single-column DataFrame."""
    values_df = materialize(df.toDF("value").dropna().distinct())
    # "excess" is how much longer an entry is than its candidate matches in the block; initially null (unconstrained).
    entries_df = values_df.selectExpr(
        "value", "0L AS block", "value AS rest", "CAST(NULL AS INT) AS excess"
    )
    final_block_dfs = []
    while True:
        final_block_dfs.append(
            _deletion_blocks(
                repartition_if_small(entries_df).where(
                    F.length("rest") <= _SHORT_LENGTH + MAX_DISTANCE
                )
            )
        )
        long_entries_df = entries_df.where(F.length("rest") > _SHORT_LENGTH)
        if long_entries_df.isEmpty():
            break
        segmented_df = _with_block_sizes(_segment_blocks(long_entries_df))
        final_block_dfs.append(
            segmented_df.where(F.col("size") <= small_block).select("block", "value")
        )
        oversized_df = segmented_df.where(F.col("size") > small_block).drop("size")
        if oversized_df.isEmpty():
            break
        entries_df = _strip_common_affixes(oversized_df)
    return _compare_within_blocks(reduce(DataFrame.union, final_block_dfs), small_block)


def _deletion_blocks(entries_df: DataFrame) -> DataFrame:
    # The second deletion position never exceeds the first, to avoid generating each pair in both orders.
    first_deletion_df = _with_deletions(entries_df, up_to=F.length("rest"))
    second_deletion_df = _with_deletions(
        first_deletion_df, up_to=F.least("deleted", F.length("rest"))
    )
    return second_deletion_df.select(
        F.xxhash64("block", "rest").alias("block"), "value"
    )


def _with_deletions(entries_df: DataFrame, up_to: Column) -> DataFrame:
    """Return each entry and its single-character deletions through position ``up_to``, skipping consecutive repeats."""
    position = F.col("deleted")
    is_run_start = F.substring("rest", position, 1) != F.substring(
        "rest", position - 1, 1
    )
    variant = F.when(
        position > 0, F.overlay("rest", F.lit(""), position, F.lit(1))
    ).otherwise(F.col("rest"))
    return (
        entries_df.withColumn("deleted", F.explode(F.sequence(F.lit(0), up_to)))
        .where((position <= 1) | is_run_start)
        .withColumn("rest", variant)
    )


def _segment_blocks(entries_df: DataFrame) -> DataFrame:
    """Emit one entry per combination of two edited segments and their length deltas, with those segments as ``rest``."""
    edit_patterns = [
        (*segments, *deltas)
        for segments in combinations(range(_NUM_SEGMENTS), 2)
        for deltas in _LENGTH_DELTAS
    ]
    exploded_patterns = F.inline(F.expr(f"array({', '.join(map(str, edit_patterns))})"))
    first = F.col("first")
    second = F.col("second")
    first_delta = F.col("first_growth")
    total_delta = first_delta + F.col("second_growth")
    match_length = F.length("rest") - total_delta

    def get_offset(segment: Column) -> Column:
        """Return the segment's start offset in the candidate match."""
        return F.floor(segment * match_length / _NUM_SEGMENTS).cast("int")

    boundaries = [
        get_offset(first),
        get_offset(first + 1) + first_delta,
        get_offset(second) + first_delta,
        get_offset(second + 1) + total_delta,
    ]
    substrings = [
        F.substring("rest", start + 1, end - start)
        for start, end in pairwise([F.lit(0), *boundaries, F.length("rest")])
    ]
    intact = substrings[0::2]
    edited = substrings[1::2]
    return materialize(
        repartition_if_small(entries_df)
        .select(
            "*",
            exploded_patterns.alias("first", "second", "first_growth", "second_growth"),
        )
        .where(F.isnull("excess") | (F.col("excess") == total_delta))
        .select(
            "value",
            F.xxhash64("block", match_length, first, second, *intact).alias("block"),
            F.concat(*edited).alias("rest"),
            total_delta.alias("excess"),
        )
        .distinct()
    )


def _with_block_sizes(entries_df: DataFrame) -> DataFrame:
    """Add each entry's block ``size`` and drop blocks that cannot contain a matching pair."""
    sizes_df = entries_df.groupBy("block").agg(
        F.count("*").alias("size"), F.min("excess").alias("least_excess")
    )
    candidate_blocks = Lookup(
        sizes_df.where("size > 1 AND least_excess = 0"), ["block"], ["size"]
    )
    return materialize(
        join_lookups(entries_df, candidate_blocks).where(F.isnotnull("size"))
    )


def _strip_common_affixes(entries_df: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix from ``rest``, which preserves edit distances within the block."""
    remainder = F.col("rest")
    length = F.length("rest")
    prefix_length = _common_prefix_length(remainder)
    suffix_length = F.least(
        _common_prefix_length(F.reverse(remainder)), F.min(length) - prefix_length
    )
    affixes_df = entries_df.groupBy("block").agg(
        prefix_length.alias("head"), suffix_length.alias("tail")
    )
    trimmed = F.substring(
        remainder, F.col("head") + 1, length - F.col("head") - F.col("tail")
    )
    trimmed_df = join_lookups(
        entries_df, Lookup(affixes_df, ["block"], ["head", "tail"])
    ).withColumn("rest", trimmed)
    return materialize(trimmed_df.drop("head", "tail"))


def _common_prefix_length(text: Column) -> Column:
    """Return an aggregate for a group's common prefix length, from its min and max strings; 0 if they are equal."""
    char_matches = F.zip_with(
        F.split(F.min(text), ""),
        F.split(F.max(text), ""),
        lambda a, b: F.equal_null(a, b),
    )
    return F.greatest(F.array_position(char_matches, False) - 1, F.lit(0)).cast("int")


def _compare_within_blocks(blocks_df: DataFrame, tile_size: int) -> DataFrame:
    """Return the distinct pairs within ``MAX_DISTANCE`` that share a block.

    The self-join is tiled because deletion blocks are unbounded, e.g. when many strings differ only at the same two
    positions.
    """
    return (
        self_join_within_blocks(materialize(blocks_df), ["block"], tile_size)
        .withColumnsRenamed({"value_1": "smaller", "value_2": "larger"})
        .where("smaller < larger")
        .select(
            "smaller",
            "larger",
            F.levenshtein("smaller", "larger", MAX_DISTANCE)
            .cast("long")
            .alias("distance"),
        )
        .where("distance > 0")
        .distinct()
    )
