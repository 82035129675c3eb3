"""Tests for functional dependency statistics (against brute force) and shuffle volume. All data is synthetic."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from starloom.operators import dependencies
from starloom.operators.dependencies import compute_dependency_strengths
from tests.support import collect_sorted_rows, count_shuffled_rows, table


def compute_dependency_stats_reference(rows, key, dependent, null_is_value):
    counts_by_key = defaultdict(Counter)
    for row in rows:
        if row[key] is not None and (null_is_value or row[dependent] is not None):
            counts_by_key[row[key]][row[dependent]] += 1
    groups = counts_by_key.values()
    conflicting_keys = sum(len(counts) > 1 for counts in groups)
    agreeing_rows = sum(max(counts.values()) for counts in groups)
    return (
        key,
        dependent,
        sum(counts.total() for counts in groups),
        len(groups),
        conflicting_keys,
        agreeing_rows,
    )


@pytest.mark.parametrize("null_is_value", [True, False])
def test_counts_are_exact_with_hot_keys_delimiters_and_escape_sequences(
    spark, monkeypatch, null_is_value
):
    monkeypatch.setattr(dependencies, "_FEW_KEYS", 50)
    rng = random.Random(8)
    special_values = [None, "", "|", "\\", "\\0", "\\/", "\\|", "a|b", "é\0"]
    rows = [
        {
            "many": rng.choice(
                ["hot", rng.choice(special_values), str(rng.randrange(400))]
            ),
            "few": rng.choice(special_values),
            "number": rng.choice([None, rng.randrange(300)]),
            "empty": None,
        }
        for _ in range(9000)
    ]
    pairs = list(itertools.permutations(rows[0], 2))
    source_df = table(spark, "many string, few string, number long, empty string", rows)
    result_df = compute_dependency_strengths(source_df, pairs, null_is_value).drop(
        "strength"
    )
    assert collect_sorted_rows(result_df) == sorted(
        compute_dependency_stats_reference(rows, *pair, null_is_value) for pair in pairs
    )


def test_rows_are_shuffled_once_per_key_regardless_of_dependent_column_count(spark):
    df = spark.range(20_000).selectExpr(
        "string(id) AS key", *(f"string(id % {n}) AS c{n}" for n in range(1, 13))
    )
    pairs = [("key", name) for name in df.columns[1:]]
    assert (
        20_000
        <= count_shuffled_rows(
            spark, lambda: compute_dependency_strengths(df, pairs).collect()
        )
        < 22_000
    )
