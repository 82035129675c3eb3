"""Generic operator tests: correctness against brute-force references and handling of key skew."""

import itertools
import math
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starloom.operators.asof import attach_as_of
from starloom.operators.blocks import self_join_within_blocks
from starloom.operators.components import find_connected_components
from starloom.operators.dedup import keep_first, keep_last
from starloom.operators.flows import flow_along
from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.near_matches import find_near_matches
from starloom.operators.ordering import SortedRows
from starloom.operators.quantiles import exact_quantiles
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows, table


def test_deduplication_keeps_entire_first_or_last_row(spark):
    df = table(
        spark,
        "key string, position long, name string",
        [("a", 2, "x"), ("a", 1, None), (None, 3, "y"), (None, 4, "z")],
    )
    assert collect_sorted_rows(keep_first(df, ["key"], ["position"])) == [
        (None, 3, "y"),
        ("a", 1, None),
    ]
    assert collect_sorted_rows(
        keep_last(df, ["key"], ["position"], size=F.count("*"))
    ) == [(None, 4, "z", 2), ("a", 2, "x", 2)]


def test_row_numbers_and_running_totals_continue_across_partitions(either_session):
    positions = random.Random(0).sample(range(-(2**61), 2**61), 500)
    amounts = {position: Decimal(position % 1000 - 300) / 100 for position in positions}
    ordered = SortedRows(
        table(either_session, "position long, amount decimal(24,2)", amounts.items()),
        ["position"],
    )
    numbered_df = ordered.numbered("number", start=10)
    assert collect_sorted_rows(numbered_df, "number", "position") == list(
        enumerate(sorted(positions), start=10)
    )
    result = ordered.with_running_total("amount", "total", "number")
    totals = itertools.accumulate(amounts[position] for position in sorted(positions))
    assert collect_sorted_rows(result, "position", "number", "total") == list(
        zip(sorted(positions), itertools.count(1), totals)
    )
    assert (
        "SinglePartition" not in get_physical_plan(result)
        and get_physical_plan(result).count("Exchange") == 1
    )


def test_forward_fill_spans_all_null_partitions(as_if_large):
    df = as_if_large.range(1000).withColumn(
        "value", F.when(F.col("id").isin(3, 990), F.col("id"))
    )
    filled_df = SortedRows(df, ["id"]).fill_forward("value")
    assert [value for _, value in collect_sorted_rows(filled_df)] == [None] * 3 + [
        3
    ] * 987 + [990] * 10


@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookups_keep_unmatched_rows_and_fan_out_on_duplicate_keys(
    either_session, match_nulls
):
    keys = [None] * 100 + [1] * 100 + list(range(60))
    lookup_rows = [
        (None, "none"),
        (1, "one"),
        (1, "again"),
        *((key, str(key)) for key in range(2, 30)),
    ]
    df = table(either_session, "key int", [(key,) for key in keys]).repartition(5)
    result = join_lookups(
        df,
        Lookup(
            table(either_session, "key long, name string", lookup_rows),
            ["key"],
            ["name"],
            match_nulls,
        ),
    )
    names_by_key = {
        key: [
            name
            for lookup_key, name in lookup_rows
            if lookup_key == key and (match_nulls or key is not None)
        ]
        for key in keys
    }
    assert collect_sorted_rows(result) == sort_rows(
        (key, name) for key in keys for name in names_by_key[key] or [None]
    )


def test_identical_hot_key_rows_are_spread_across_partitions(as_if_large):
    df = as_if_large.range(40_000, numPartitions=32).select(
        F.when(F.col("id") % 4 == 0, F.col("id")).alias("key")
    )
    lookup_df = as_if_large.range(40_000).select(
        F.nullif("id", F.lit(1)).alias("key"), F.col("id").alias("value")
    )
    result = join_lookups(df, Lookup(lookup_df, ["key"], ["value"], match_nulls=True))
    partition_sizes = [
        size
        for _, size in result.groupBy(F.spark_partition_id())
        .agg(F.count("value"))
        .collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 20_000


def test_lookup_is_broadcast_only_within_threshold(spark):
    df = spark.range(100)
    small_df, large_df = (
        spark.range(size).withColumn("value", F.col("id") * 2) for size in (100, 10**9)
    )
    assert "hashpartitioning" not in get_physical_plan(
        join_lookups(df, Lookup(small_df, ["id"], ["value"]))
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookups(df, Lookup(large_df, ["id"], ["value"]))
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_observation_per_key(either_session, forward):
    rng = random.Random(1)
    keys = ["hot"] * 5 + ["a", "b", "unseen", None]
    times = [None, *range(40)]
    rows = [(row_id, rng.choice(keys), rng.choice(times)) for row_id in range(400)]
    observations = {(rng.choice(keys), rng.choice(times)) for _ in range(25)} - {
        ("unseen", time) for time in times
    }

    def find_nearest(key, time):
        candidate_times = [
            ts
            for observed_key, ts in observations
            if observed_key == key and None not in (key, time, ts)
        ]
        return min(
            (ts for ts in candidate_times if ts == time or (ts > time) == forward),
            key=lambda ts: abs(ts - time),
            default=None,
        )

    result = attach_as_of(
        table(either_session, "id long, key string, time long", rows),
        table(either_session, "key string, at long", observations),
        key="key",
        row_time="time",
        observed_time="at",
        take={"nearest": "at"},
        row_identity=["id"],
        forward=forward,
    )
    assert collect_sorted_rows(result) == [
        (row_id, key, time, find_nearest(key, time)) for row_id, key, time in rows
    ]


def test_exact_quantiles_use_nearest_rank(either_session):
    rng = random.Random(2)
    groups = {
        name: [rng.randrange(-50, 50) for _ in range(size)]
        for name, size in [(None, 7), ("a", 1), ("hot", 400)]
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [None, *values]
    ]
    fractions = {"low": Fraction(1, 4), "high": Fraction(95, 100)}
    result = exact_quantiles(
        table(either_session, "name string, value long", rows),
        ["name"],
        "value",
        fractions,
    )
    assert collect_sorted_rows(result) == [
        (
            name,
            *(
                sorted(values)[math.ceil(fraction * len(values)) - 1]
                for fraction in fractions.values()
            ),
        )
        for name, values in groups.items()
    ]


def test_connected_components_of_chain_star_and_ring_graphs(either_session):
    nodes = random.Random(3).sample(range(1000), 300)
    chain = nodes[:120]
    star = nodes[120:290]
    ring = nodes[290:]
    edges = [
        *itertools.pairwise(chain),
        *((max(star), leaf) for leaf in star),
        *itertools.pairwise([*ring, ring[0]]),
    ]
    roots = find_connected_components(
        table(either_session, "a long, b long", edges + edges[:5])
    )
    assert collect_sorted_rows(roots) == sorted(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node > min(component)
    )


def test_values_propagate_along_edges_of_high_degree_node(either_session):
    edges = [(0, target, 0.5) for target in range(1, 101)] + [
        (node, 0, 2.0) for node in (1, 2, 3)
    ]
    values = table(
        either_session,
        "node long, value double",
        [(0, 4.0), (1, 1.0), (2, 10.0), (999, 7.0)],
    )
    with flow_along(
        table(either_session, "node long, target long, share double", edges),
        101,
        lane_size=10,
    ) as propagate:
        assert collect_sorted_rows(propagate(values)) == [
            (0, 22.0),
            *((target, 2.0) for target in range(1, 101)),
        ]
        assert collect_sorted_rows(propagate(propagate(values)))[:2] == [
            (0, 12.0),
            (1, 11.0),
        ]


def bounded_edit_distance(left, right, max_distance=2):
    """Return the edit distance if it is at most `max_distance`, otherwise a value above that limit."""
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    left, right = left[prefix_length:], right[prefix_length:]
    if not (left and right and max_distance):
        return max(len(left), len(right))
    suffix_pairs = [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    return 1 + min(
        bounded_edit_distance(*pair, max_distance - 1) for pair in suffix_pairs
    )


def test_near_matches_of_short_long_and_highly_similar_strings(either_session):
    rng = random.Random(4)

    def add_typo(text):
        index = rng.randrange(len(text) + 1)
        return (
            text[:index]
            + rng.choice(["", "a", "é", "\U0001f600"])
            + text[index + rng.randrange(2) :]
        )

    texts = {"", "ab", "ba", "～", "\U0001f600"}
    for length in (1, 3, 8, 13, 22, 23, 24, 25, 26, 27, 28, 41, 300):
        base = "".join(rng.choices("abé", k=length))
        texts |= {
            base,
            *(add_typo(base) for _ in range(6)),
            *(add_typo(add_typo(base)) for _ in range(14)),
        }
    branches = {
        f"Amalgamated Trading Company of the North, branch {rng.randrange(3000)} (closed)"
        for _ in range(90)
    }
    texts |= branches | {add_typo(name) for name in sorted(branches)[:30]}
    distances = (
        (a, b, bounded_edit_distance(a, b))
        for a, b in itertools.combinations(sorted(texts), 2)
    )
    matches = find_near_matches(
        table(either_session, "name string", zip([None, "ab", *texts])), small_block=32
    )
    assert Counter(map(tuple, matches.collect())) == Counter(
        pair for pair in distances if pair[2] <= 2
    )


def test_near_matches_with_long_common_prefix_and_suffix(spark):
    rng = random.Random(8)
    prefix, suffix = (
        "".join(rng.choices("abc\U0001f600 ", k=length)) for length in (400, 60)
    )
    middles = sorted(
        {"".join(rng.choices("abcdef", k=rng.randrange(4, 8))) for _ in range(150)}
    )
    expected = [
        (*sorted(prefix + middle + suffix for middle in pair), distance)
        for pair in itertools.combinations(middles, 2)
        if (distance := bounded_edit_distance(*pair)) <= 2
    ]
    texts = table(
        spark, "name string", [(prefix + middle + suffix,) for middle in middles]
    )
    assert collect_sorted_rows(find_near_matches(texts, small_block=8)) == sorted(
        expected
    )


def test_skewed_block_is_spread_across_partitions(as_if_large):
    df = as_if_large.range(310).selectExpr(
        "greatest(id - 299, 0) AS block", "id AS value"
    )
    pairs = (
        self_join_within_blocks(df, ["block"], tile_size=20)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(pairs) == len({row[:3] for row in pairs}) == 300**2 + 10
    assert max(Counter(row.task for row in pairs).values()) < 0.35 * len(pairs)
