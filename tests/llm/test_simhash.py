"""Test SimHash fingerprints, anchors and near-duplicate groups against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starloom.llm.anchors import candidate_pairs, assign_cells, find_spanning_edges
from starloom.llm.queries import read_table, simhash_groups
from starloom.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    with_simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
)
from tests.support import collect_sorted_rows, table


def simhash_slowly(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def find_pairs_within_distance(fingerprints, max_distance):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance).tolist()


def flip_bits(value, bit_positions):
    return ((value ^ sum(1 << bit for bit in bit_positions)) + 2**63) % 2**64 - 2**63


def assert_same_components(fingerprints, edges, max_distance):
    expected_edges = [
        (fingerprints[i], fingerprints[j])
        for i, j in find_pairs_within_distance(fingerprints, max_distance)
    ]
    assert label_connected_components(
        fingerprints, edges
    ) == label_connected_components(fingerprints, expected_edges)


def test_edge_case_fingerprints_match_reference(odd_docs):
    fingerprints = collect_by_doc_id(with_simhash(odd_docs), "fingerprint")
    assert [value % 2**64 for value in fingerprints] == list(
        map(simhash_slowly, EDGE_CASE_TEXTS)
    )


def test_uses_spark_xxhash64_and_sets_tied_bits_to_zero(spark):
    expected = F.xxhash64(F.lit("a b c d")).bitwiseAND(F.xxhash64(F.lit("b c d É")))
    assert (
        with_simhash(make_documents(spark, ["A  b\tc\nd É"]))
        .select(F.col("fingerprint") == expected)
        .first()[0]
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
def test_anchors_find_all_pairs_regardless_of_which_bits_differ(scattered, distance):
    rng, fingerprints = random.Random(distance), set()
    for n_low_bits in range(distance + 2):
        for n_high_bits in range(distance + 2 - n_low_bits):
            for base_hash in (
                rng.getrandbits(64) for _ in range(3 if distance > 4 else 15)
            ):
                bit_positions = rng.sample(range(32), n_low_bits) + rng.sample(
                    range(32, 64), n_high_bits
                )
                fingerprints |= {
                    flip_bits(base_hash, []),
                    flip_bits(base_hash, bit_positions),
                }
    edges_df = find_spanning_edges(
        table(scattered, "fingerprint long", zip(fingerprints)), distance
    )
    assert_same_components(list(fingerprints), edges_df.collect(), distance)


def test_skewed_anchor_is_split_into_bounded_cells(scattered):
    rng = random.Random(5)
    fingerprints = list(
        {flip_bits(0, rng.sample(range(32, 64), 16)) for _ in range(600)}
        | {n << 40 for n in range(256)}
    )
    fingerprints_df = table(scattered, "fingerprint long", zip(fingerprints))
    max_cell_size = (
        assign_cells(fingerprints_df, 2, tile_size=64)
        .groupBy("cell")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_cell_size < 3 * 64
    edges = find_spanning_edges(fingerprints_df, 2, tile_size=64).collect()
    assert_same_components(fingerprints, edges, 2)


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_large_cells_prune_most_pairs_without_false_negatives(distance):
    rng, rows = random.Random(distance), []
    for cell, size in [(-(2**63), 500), (3, 5), (2**62, 33)]:
        for base_hash in (rng.getrandbits(64) for _ in range(size)):
            neighbour = flip_bits(base_hash, rng.sample(range(64), distance)) % 2**64
            rows += [(cell, base_hash, True), (cell, neighbour, False)]
    cells, fingerprints, is_build_side = map(
        np.array, zip(*rows), (np.int64, np.uint64, bool)
    )
    batches = candidate_pairs(cells, fingerprints, is_build_side, distance)
    candidates = [
        pair
        for probe_indices, build_indices in batches
        for pair in zip(probe_indices.tolist(), build_indices.tolist())
    ]
    assert {(build_idx + 1, build_idx) for build_idx in range(0, len(rows), 2)} <= set(
        candidates
    )
    assert all(
        cells[probe_idx] == cells[build_idx]
        and is_build_side[build_idx] > is_build_side[probe_idx]
        for probe_idx, build_idx in candidates
    )
    assert len(candidates) < 500 * 500 / 15


def test_query_groups_near_duplicates_transitively(scattered, small_data, tmp_path):
    words = generate_text(9, 600).split()
    texts = collect_by_doc_id(read_table(scattered, small_data, "documents"), "text")
    for index in range(0, 600, 4):
        words[index] = "changed"
        texts.append(" ".join(words))
    texts += [*EDGE_CASE_TEXTS, *[texts[3]] * 200]
    random.Random(1).shuffle(texts)
    make_documents(scattered, texts).write.parquet(str(tmp_path / "documents.parquet"))

    fingerprints = list(map(simhash_slowly, texts))
    component_ids = label_connected_components(
        range(len(texts)), find_pairs_within_distance(fingerprints, 4)
    )
    assert any(
        (value ^ fingerprints[component_ids[doc_id]]).bit_count() > 4
        for doc_id, value in enumerate(fingerprints)
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]
    assert collect_sorted_rows(simhash_groups(scattered, str(tmp_path))) == expected


def test_handles_null_keys_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, "a"),
        (7, "A"),
        *[(None, "b"), (1, "c")] * 2,
        (1, "d"),
        (2, "d"),
        (4, None),
        (3, " "),
    ]
    docs = table(spark, "doc_id long, text string", rows)
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("fingerprint", "component_id", "key", "row")}
    )
    assert collect_sorted_rows(
        near_duplicate_groups(docs), "doc_id", "component_id"
    ) == [
        *[(None, None), (None, None), (None, 7)],
        *[(1, 1), (1, 1), (1, 1), (2, 1), (3, 3), (4, 3), (7, 7)],
    ]
    expected_rows = [(None, "b"), (1, "c"), (1, "d"), (3, " "), (7, "A")]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (*row, *["mine"] * 4) for row in expected_rows
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
