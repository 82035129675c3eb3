"""Test the multiset hash's algebraic properties and compare its values with a pure-Python reference."""

import hashlib
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from starloom.llm.fingerprints import (
    aggregate_fingerprints,
    delete,
    fingerprint,
    add_fingerprints,
    estimate_similarity,
    to_hex,
    with_fingerprints,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents
from tests.support import get_physical_plan, collect_sorted_rows, table


def fingerprint_slowly(text):
    digests = [
        hashlib.sha256(line.encode()).digest()
        for line in (text or "").split("\n")
        if line
    ]
    seeds = (xxhash.xxh64_intdigest(struct.pack("<i", lane), 42) for lane in range(64))
    sums = (
        sum(
            struct.unpack_from(">h", xxhash.xxh64_digest(digest, seed))[0]
            for digest in digests
        )
        for seed in seeds
    )
    return "".join(f"{total % 2**32:08x}" for total in sums)


def fingerprint_literal(text):
    return fingerprint(F.lit(text))


def test_fingerprints_are_sums_of_paragraph_vectors(odd_docs):
    hex_df = with_fingerprints(odd_docs).withColumn("hex", to_hex(F.col("fingerprint")))
    assert collect_by_doc_id(hex_df, "hex") == list(
        map(fingerprint_slowly, EDGE_CASE_TEXTS)
    )
    assert "Python" not in get_physical_plan(hex_df)


def test_fingerprint_ignores_order_and_blank_lines_but_not_duplicates_or_edits(spark):
    docs = make_documents(
        spark, ["a\nb\nc", "c\n\na\nb\n", "a\nb\nc\nc", "a\nb\nC", "a\nbc"]
    )
    original, reordered, *others = map(
        tuple, collect_by_doc_id(with_fingerprints(docs), "fingerprint")
    )
    assert original == reordered and len({original, *others}) == 4


def test_paragraphs_can_be_added_and_deleted_incrementally(spark):
    checks = spark.range(1).select(
        add_fingerprints(fingerprint_literal("a\nc"), fingerprint_literal("b"))
        == fingerprint_literal("a\nb\nc"),
        delete(fingerprint_literal("a\nb\nc\nb"), fingerprint_literal("b\na"))
        == fingerprint_literal("c\nb"),
        delete(fingerprint_literal("a"), fingerprint_literal("a"))
        == fingerprint_literal(None),
    )
    assert all(checks.first())


def test_lanes_wrap_on_overflow(spark):
    max_int, one = F.lit([2**31 - 1]), F.lit([1])
    wrapped = spark.range(1).select(
        add_fingerprints(max_int, one), delete(add_fingerprints(max_int, one), one)
    )
    assert tuple(wrapped.first()) == ([-(2**31)], [2**31 - 1])
    assert collect_sorted_rows(
        aggregate_fingerprints(
            spark.range(3).select(max_int.alias("fingerprint")), lanes=1
        )
    ) == [([2**31 - 3],)]


def test_group_fingerprint_equals_fingerprint_of_concatenated_texts(spark):
    docs = table(
        spark,
        "source string, text string",
        [("x", "a\nb"), ("x", None), ("x", "b"), (None, "c")],
    )
    aggregated = aggregate_fingerprints(with_fingerprints(docs), ["source"]).select(
        "source", to_hex(F.col("fingerprint"))
    )
    assert collect_sorted_rows(aggregated) == [
        (None, fingerprint_slowly("c")),
        ("x", fingerprint_slowly("b\nb\na")),
    ]


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    def fingerprint_lines(start):
        return fingerprint(
            F.lit("\n".join(f"line {i}" for i in range(start, start + 100))), lanes=1024
        )

    similarities = spark.range(1).select(
        *(
            estimate_similarity(fingerprint_lines(0), fingerprint_lines(offset))
            for offset in (0, 20, 50, 100)
        )
    )
    assert list(similarities.first()) == pytest.approx([1, 0.8, 0.5, 0], abs=0.08)
    assert tuple(
        spark.range(1)
        .select(
            estimate_similarity(fingerprint_literal(""), fingerprint_literal(None)),
            estimate_similarity(fingerprint_literal(""), fingerprint_literal("a")),
        )
        .first()
    ) == (1, 0)
