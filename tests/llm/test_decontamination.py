"""Test the FM-index against a brute-force search, and decontamination against its reference SQL."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.decontamination import find_contamination
from starloom.llm.fm_index import FmIndex, suffix_array
from starloom.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents
from tests.support import assert_matches_sql, table

ITEM_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans", "clean_text")
SYMBOL_STRATEGY = st.integers(1, 3)


@settings(deadline=None, database=None)
@given(
    st.lists(SYMBOL_STRATEGY, max_size=150),
    st.lists(SYMBOL_STRATEGY, min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_fm_index_locates_all_occurrences(symbols, pattern, sample_rate):
    text = [*symbols, 5]
    index = FmIndex(np.array(text), sample_rate)
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_suffix_array_is_sorted_when_packed_key_and_position_would_overflow():
    text = [2**31 - i % 3 for i in range(40)] + [0]
    assert suffix_array(np.array(text, np.uint32)).tolist() == sorted(
        range(41), key=lambda start: text[start:]
    )


@pytest.fixture(scope="module")
def tangled_data(spark, tmp_path_factory):
    """Write texts with a tiny vocabulary so that n-grams overlap, repeat and match multiple benchmark items."""
    rng = random.Random(8)

    def make_text(num_words):
        return "".join(
            rng.choice(["a", "A", "é1"]) + rng.choice([" ", " ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    items = [
        (item_id, make_text(rng.choice([7, 9, 10, 11, 14]))) for item_id in range(14)
    ]
    items += [
        items[0],
        (3, "SAME text"),
        (None, "two spaces"),
        (20, None),
        (21, "..."),
        (100, items[1][1]),
    ]
    data_dir = tmp_path_factory.mktemp("tangled")
    docs = make_documents(
        spark,
        [
            *(make_text(rng.randrange(60)) for _ in range(200)),
            "a " * 3000,
            *EDGE_CASE_TEXTS,
        ],
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    table(spark, ITEM_SCHEMA, [*items, (22, "a " * 30)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize("data", ["small_data", "tangled_data"])
def test_query_matches_reference_sql(spark, data, request):
    data_dir = request.getfixturevalue(data)
    result = benchmark_contamination(spark, data_dir)
    rows = result.collect()
    assert_matches_sql(result.dtypes, rows, BENCHMARK_CONTAMINATION_SQL, data_dir)
    assert {row.contaminated for row in rows} == {False, True}


def test_result_is_independent_of_shard_and_block_size(scattered, tangled_data):
    docs, items = (
        scattered.read.parquet(f"{tangled_data}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    sharded_result = find_contamination(docs, items, shard_bytes=2000, block_bytes=400)
    assert collect_by_doc_id(sharded_result, *RESULT_COLUMNS) == collect_by_doc_id(
        find_contamination(docs, items), *RESULT_COLUMNS
    )


def test_spans_are_merged_and_removed_within_document_boundaries(spark):
    items = table(
        spark,
        "item_id string, text string",
        [("q", "one two three four"), ("p", "five")],
    )
    texts = [
        "Né 🙂: ONE, two three-four five! Keep. Five",
        "ends with one two",
        "three four",
        None,
    ]
    assert collect_by_doc_id(
        find_contamination(make_documents(spark, texts).coalesce(1), items, window=3),
        *RESULT_COLUMNS,
    ) == [
        (9, 6, ["p", "q"], [(6, 30, 2, 5), (38, 42, 8, 1)], "Né 🙂: \n! Keep. \n"),
        (4, 0, [], [], texts[1]),
        (2, 0, [], [], texts[2]),
        (0, 0, [], [], None),
    ]


@pytest.mark.parametrize("block_bytes", [20, 1000])
def test_cleaned_text_can_be_checked_against_second_benchmark(spark, block_bytes):
    docs = make_documents(spark, ["a one b two c three", "nothing to cut", None])
    first_pass = find_contamination(docs, table(spark, ITEM_SCHEMA, [(1, "one")]))
    second_benchmark = table(spark, ITEM_SCHEMA, [(2, "two"), (3, "three")])
    second_pass = find_contamination(
        first_pass, second_benchmark, text="clean_text", block_bytes=block_bytes
    )
    assert collect_by_doc_id(second_pass, "item_ids", "clean_text") == [
        ([2, 3], "a \n b \n c \n"),
        ([], "nothing to cut"),
        ([], None),
    ]


def test_empty_benchmark_produces_no_matches(spark, odd_docs):
    result = find_contamination(odd_docs, table(spark, ITEM_SCHEMA, []))
    assert collect_by_doc_id(result, "n_hit", "clean_text") == [
        (0, text) for text in EDGE_CASE_TEXTS
    ]
