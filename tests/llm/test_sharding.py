"""Test shard assignment against an exhaustive search over all contiguous partitions."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.queries import document_shards, read_table
from starloom.llm.sharding import assign_shards, text_group, text_size
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id
from tests.support import table


def shard(spark, rows, n_shards, slack=0):
    df = table(
        spark,
        "doc_id long, group long, size long",
        ((doc_id, *row) for doc_id, row in enumerate(rows)),
    )
    return assign_shards(
        df, n_shards, F.col("size"), F.col("group"), F.col("doc_id"), slack
    )


def get_shard_sizes(sharded_rows):
    totals = Counter()
    for row in sharded_rows:
        totals[row.shard] += row.size
    return [totals[shard_id] for shard_id in range(len(totals))]


def compute_optimal_max_shard_size(sizes, n_shards):
    """Return the smallest achievable maximum shard size, using dynamic programming over the last split point."""
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], total - prefix_sums[: i + 1]).min()
                for i, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


@pytest.mark.parametrize(
    ("seed", "shards", "scale"), [(1, 16, 40), (2, 7, 10**9), (3, 3, 2)]
)
def test_minimizes_max_shard_size(as_if_large, seed, shards, scale):
    rng = random.Random(seed)
    rows = [
        (rng.randrange(4000), 1 + int(scale * rng.lognormvariate(0, 1.2)))
        for _ in range(6000)
    ]
    sharded_rows = sorted(
        shard(as_if_large, rows, shards).collect(),
        key=lambda row: (row.group, row.doc_id),
    )
    group_sizes = Counter()
    for row in sharded_rows:
        group_sizes[row.group] += row.size
    assert max(get_shard_sizes(sharded_rows)) == compute_optimal_max_shard_size(
        list(group_sizes.values()), shards
    )
    assert len({(row.group, row.shard) for row in sharded_rows}) == len(group_sizes)
    row_counts = Counter(row.shard for row in sharded_rows)
    assert [(row.shard, row.slot) for row in sharded_rows] == [
        (shard_id, slot)
        for shard_id in range(shards)
        for slot in range(row_counts[shard_id])
    ]


@pytest.mark.parametrize(("shards", "slack"), [(16, 30), (60, 400)])
def test_max_shard_size_is_within_slack_of_optimum(as_if_large, shards, slack):
    rng = random.Random(shards)
    rows = [
        (rng.randrange(2000), int(40 * rng.lognormvariate(0, 1.2))) for _ in range(4000)
    ]
    sharded_rows = sorted(
        shard(as_if_large, rows, shards, slack).collect(),
        key=lambda row: (row.group, row.doc_id),
    )
    group_sizes = np.bincount([group for group, _ in rows], [size for _, size in rows])
    assert (
        max(get_shard_sizes(sharded_rows))
        <= compute_optimal_max_shard_size(group_sizes, shards) + slack
    )
    assert len({(row.group, row.shard) for row in sharded_rows}) == len(
        {group for group, _ in rows}
    )
    row_counts = Counter(row.shard for row in sharded_rows)
    assert [(row.shard, row.slot) for row in sharded_rows] == [
        (shard_id, slot)
        for shard_id in range(shards)
        for slot in range(row_counts[shard_id])
    ]


def test_planning_with_slack_collects_about_one_row_per_shard(spark, monkeypatch):
    df = spark.range(400_000).selectExpr("id", "1 + pmod(hash(id), 50) AS size")
    collected_rows = []
    original_collect = type(df).collect
    with monkeypatch.context() as patch:
        patch.setattr(
            type(df),
            "collect",
            lambda self: collected_rows.extend(rows := original_collect(self)) or rows,
        )
        sharded_df = assign_shards(
            df, 5000, F.col("size"), F.col("id"), F.col("id"), slack=50
        )
    sizes = [size for _, size in sharded_df.groupBy("shard").sum("size").collect()]
    capacity = math.ceil(sum(sizes) / 5000)
    assert (
        len(sizes) == math.ceil(sum(sizes) / capacity)
        and max(sizes) < capacity + 50
        and len(collected_rows) < 5100
    )


@pytest.mark.parametrize("slack", [0, 5])
def test_skewed_group_gets_own_shard_and_others_stay_balanced(as_if_large, slack):
    rows = [(group, 1) for group in range(601) if group != 300] + [(300, 1)] * 300
    assert get_shard_sizes(shard(as_if_large, rows, 7, slack).collect()) == [
        100,
        100,
        100,
        300,
        100,
        100,
        100,
    ]


def test_fewer_groups_than_shards_leaves_trailing_shards_empty(spark):
    assert collect_by_doc_id(
        shard(spark, [(5, 9), (None, 4), (5, 1)], 16), "shard", "slot"
    ) == [(1, 0), (0, 0), (1, 1)]


def test_assigns_rows_with_null_or_non_positive_size(spark):
    assert collect_by_doc_id(
        shard(spark, [(1, None), (2, 0), (3, -4)], 2), "shard", "slot"
    ) == [(0, 0), (0, 1), (0, 2)]
    assert collect_by_doc_id(
        shard(spark, [(1, 0), (2, 5), (3, None), (4, 5), (5, 0)], 2), "shard"
    ) == [0, 0, 0, 1, 1]


def test_edge_case_texts_are_sized_in_bytes_and_duplicates_share_a_shard(odd_docs):
    sharded_df = assign_shards(
        odd_docs.withColumn("size", text_size()),
        13,
        F.col("size"),
        text_group(),
        F.col("doc_id"),
    )
    sizes, shard_ids = zip(*collect_by_doc_id(sharded_df, "size", "shard"))
    assert list(sizes) == [len((text or "").encode()) + 1 for text in EDGE_CASE_TEXTS]
    assert (
        len(
            {
                (text or "", shard_id)
                for text, shard_id in zip(EDGE_CASE_TEXTS, shard_ids)
            }
        )
        == len(EDGE_CASE_TEXTS) - 2
    )


def test_query_produces_sixteen_balanced_shards(as_if_large, medium_data):
    texts = dict(
        read_table(as_if_large, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    sharded_rows = document_shards(as_if_large, medium_data).collect()
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        text_bytes = texts[row.doc_id].encode()
        shards_by_text[text_bytes].add(row.shard)
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "bytes",
            None,
        )
    assert len(sharded_rows) == len(texts) and {
        len(shard_ids) for shard_ids in shards_by_text.values()
    } == {1}
    assert (
        len(get_shard_sizes(sharded_rows)) == 16
        and max(get_shard_sizes(sharded_rows))
        < 1.05 * sum(get_shard_sizes(sharded_rows)) / 16
    )
