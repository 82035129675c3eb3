"""Partition ordered rows into contiguous shards, minimizing the largest shard without splitting any group.

Binary search finds the smallest capacity at which a greedy fill fits in the requested number of shards. The greedy
check only needs the last group boundary before a given byte offset. It uses a summary of the cumulative group sizes,
which Spark refines around the split points until they are exact. Rows are processed only by DataFrame functions.

Each exact split point depends on all earlier ones, so the number of passes grows with the shard count. For thousands
of shards, allow some slack: the search then needs only the groups larger than the slack, and a single pass aligns the
split points to group boundaries.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import as_text, unpack_struct
from starloom.operators.ordering import SortedRows, add_row_numbers
from starloom.sources.scratch import materialize_observed

# The initial summary has up to 2**10 buckets. Each pass tries 16 capacities and divides every bucket that contains
# a split point into 2**7 smaller buckets.
_SUMMARY_BITS = 10
_SPLIT_BITS = 7
_TRIAL_CAPACITIES = 16


def text_size(text: str = "text") -> Column:
    """Return the text's UTF-8 byte length plus one for its separator. A null text has size 1."""
    return F.octet_length(as_text(text)).cast("long") + 1


def text_group(text: str = "text") -> Column:
    """Return a hash key that groups identical texts and sorts groups pseudo-randomly. Null is treated as empty."""
    return F.unhex(F.sha2(as_text(text), 256))


def assign_shards(
    df: DataFrame,
    shards: int,
    size: Column,
    group: Column,
    order: Column,
    slack: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive zero-based ``slot`` within it, replacing columns with those names.

    Rows are sorted by ``group`` and then ``order``, nulls first, and a group is never split across shards. A group
    that exceeds the capacity gets its own shard to keep the others balanced. With too few groups, trailing shards are
    empty. A null or negative ``size`` counts as 0. Ties and duplicate rows get consecutive slots. Empty input gives
    empty output. A large group is sorted across multiple tasks, provided ``order`` distinguishes its rows.

    The largest shard exceeds the optimum by at most ``slack``, in the same unit as ``size``. With a slack of 1% of
    the mean shard size, the driver holds one number and at most 100 groups per shard, and usually no groups.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    if slack < 0:
        raise ValueError("The slack must not be negative")
    packed_df = df.select(
        F.struct("*").alias("row"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        group.alias("group"),
        order.alias("order"),
    )
    numbered_df = add_row_numbers(packed_df, ["group", "order"], "position", start=0)
    shard_starts = _find_shard_start_rows(numbered_df, shards, slack)
    sharded_df = numbered_df.withColumn(
        "shard", find_interval_index(F.col("position"), shard_starts)
    )
    slot = F.col("position") - F.get(_long_array(shard_starts), "shard")
    passthrough_cols = unpack_struct(
        "row", (name for name in df.columns if name.lower() not in ("shard", "slot"))
    )
    return sharded_df.select(*passthrough_cols, "shard", slot.alias("slot"))


def find_interval_index(value: Column, starts: Sequence[int]) -> Column:
    """Binary search ascending ``starts`` for the index of the last entry <= ``value``, or 0 if there is none."""
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(len(starts).bit_length())))
    )
    starts_array = _long_array(starts)

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(starts_array, index + step) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _long_array(values: Sequence[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _find_shard_start_rows(
    numbered_df: DataFrame, shards: int, slack: int
) -> list[int]:
    """Return the position of the first row in each non-empty shard."""
    groups_df = numbered_df.groupBy("group").agg(
        F.sum("size").alias("size"), F.max("position").alias("last_row")
    )
    cumulative_df = SortedRows(
        groups_df.drop("group"), ["last_row"]
    ).with_running_total("size", "end")
    boundaries_df, (total,) = materialize_observed(cumulative_df, F.max("end"))
    if not total:
        return [0]
    splits = (
        _cuts_with_slack(boundaries_df, total, shards, slack)
        if slack
        else _minimax_cuts(boundaries_df, total, shards)
    )
    shard = find_interval_index(F.col("end") - 1, [0, *splits[:-1]])
    last_rows = (
        boundaries_df.withColumn("shard", shard)
        .groupBy("shard")
        .agg(F.max("last_row"))
        .collect()
    )
    return [0, *sorted(last_row + 1 for _, last_row in last_rows)[:-1]]


def _find_min_capacity(total: int, fill: Callable[[int], list[int]]) -> int:
    """Binary search for the smallest capacity at which the greedy ``fill`` reaches ``total``."""
    return bisect_left(
        range(total + 1), True, key=lambda capacity: fill(capacity)[-1] == total
    )


def _cuts_with_slack(
    boundaries_df: DataFrame, total: int, shards: int, slack: int
) -> list[int]:
    """Return the optimal split points, treating groups no larger than ``slack`` as splittable.

    The resulting capacity is at most the optimum, and moving a split group to the later shard adds at most its size.
    """
    large_groups = sorted(
        map(
            tuple,
            boundaries_df.where(F.col("size") > slack)
            .selectExpr("end - size", "end")
            .collect(),
        )
    )
    fill = partial(_fill_around_large_groups, [(-1, 0), *large_groups], total, shards)
    return fill(_find_min_capacity(total, fill))


def _fill_around_large_groups(
    large_groups: Sequence[tuple[int, int]], total: int, shards: int, capacity: int
) -> list[int]:
    """Fill shards greedily, splitting anywhere except inside one of the ``large_groups``."""
    splits, start = [], 0
    while len(splits) < shards and start < total:
        shard_end = min(start + capacity, total)
        group_start, group_end = large_groups[
            bisect_left(large_groups, (shard_end,)) - 1
        ]
        if shard_end < group_end:
            shard_end = group_start if group_start > start else group_end
        splits.append(start := shard_end)
    return splits


class _BoundaryRange(NamedTuple):
    """The first and last group boundary in an aligned bucket of ``2**bits`` bytes. Others may lie between them."""

    first: int
    last: int
    bits: int


def _minimax_cuts(boundaries_df: DataFrame, total: int, shards: int) -> list[int]:
    """Return the byte offset at which each shard ends.

    A fill based on the summary covers at least as many bytes as one based on the actual groups, so its minimum capacity
    is a lower bound. Once all its split points are known group boundaries, that capacity is feasible and thus optimal.
    """
    summary = _summarize_boundaries(
        boundaries_df, F.lit(max(total.bit_length() - _SUMMARY_BITS, 0))
    )
    while True:
        capacity = _find_min_capacity(
            total,
            lambda trial_capacity: _fill_shards(summary, shards, trial_capacity)[0],
        )
        splits, unresolved = _fill_shards(summary, shards, capacity)
        if not unresolved:
            return splits
        max_width = max(bucket.last - bucket.first for bucket in unresolved)
        for trial in range(1, _TRIAL_CAPACITIES):
            unresolved |= _fill_shards(
                summary, shards, capacity + max_width * trial // _TRIAL_CAPACITIES
            )[1]
        summary = sorted(
            [
                *set(summary) - unresolved,
                *_summarize_boundaries(boundaries_df, _finer_bits(unresolved)),
            ]
        )


def _fill_shards(
    summary: Sequence[_BoundaryRange], shards: int, capacity: int
) -> tuple[list[int], set[_BoundaryRange]]:
    """Fill shards greedily. Return their end offsets and the buckets in which an end was estimated optimistically."""
    splits, unresolved, start = [], set(), 0
    while len(splits) < shards and start < summary[-1].last:
        limit = start + capacity
        next_index = bisect_right(summary, limit, key=lambda bucket: bucket.first)
        current_bucket = (
            summary[next_index - 1] if next_index else _BoundaryRange(0, 0, 0)
        )
        if limit < current_bucket.last:
            unresolved.add(current_bucket)
            start = limit if start < current_bucket.first else current_bucket.last
        else:
            start = (
                current_bucket.last
                if current_bucket.last > start
                else summary[next_index].first
            )
        splits.append(start)
    return splits, unresolved


def _summarize_boundaries(
    boundaries_df: DataFrame, bits: Column
) -> list[_BoundaryRange]:
    """Aggregate group boundaries into buckets of ``2**bits`` bytes, skipping rows where ``bits`` is null."""
    filtered_df = boundaries_df.select("end", bits.alias("bits")).where(
        "bits IS NOT NULL"
    )
    buckets_df = filtered_df.groupBy("bits", F.expr("shiftright(end, bits)")).agg(
        F.min("end"), F.max("end")
    )
    return sorted(
        _BoundaryRange(first, last, bits)
        for bits, _, first, last in buckets_df.collect()
    )


def _finer_bits(buckets: set[_BoundaryRange]) -> Column:
    """Return the next finer bucket width, in bits, for group boundaries within ``buckets``, and null otherwise."""
    cases = []
    for bits in {bucket.bits for bucket in buckets}:
        prefixes = ", ".join(
            str(bucket.first >> bits) for bucket in buckets if bucket.bits == bits
        )
        cases.append(
            f"WHEN shiftright(end, {bits}) IN ({prefixes}) THEN {max(bits - _SPLIT_BITS, 0)}"
        )
    return F.expr(f"CASE {' '.join(cases)} END")
