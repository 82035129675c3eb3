"""Contract tests for column-adding operators: null keys, duplicate rows, name collisions, empty input, no shuffle."""

import pytest
from pyspark.sql import functions as F

from starloom.llm.decontamination import find_contamination
from starloom.llm.fingerprints import with_fingerprints
from starloom.llm.language_id import identify_languages, train_language_model
from starloom.llm.licenses import scan_licenses
from starloom.llm.pieces import encode_pieces
from starloom.llm.queries import PIECE_MODEL
from starloom.llm.secret_scan import learn_formats, scan_secrets
from starloom.llm.sharding import assign_shards, text_group, text_size
from starloom.llm.simhash import with_simhash
from starloom.llm.token_counts import count_tokens
from starloom.llm.vocabularies import tokenizer_file
from tests.support import get_physical_plan, table

ROW_WISE_OPERATORS = {
    "pieces": lambda docs: encode_pieces(
        docs, tokenizer_file(PIECE_MODEL), verify=True
    ),
    "fingerprints": with_fingerprints,
    "licenses": scan_licenses,
    "languages": lambda docs: identify_languages(
        docs, train_language_model(docs, steps=5)
    ),
    "secrets": lambda docs: scan_secrets(docs, learn_formats(docs, labelled={})),
    "contamination": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "simhash": with_simhash,
    "token_counts": lambda docs: count_tokens(docs, [b" All", b" rights"]),
}
OPERATORS = ROW_WISE_OPERATORS | {
    "shards": lambda docs: assign_shards(
        docs, 2, text_size(), text_group(), F.col("doc_id")
    )
}
INTERNAL_COLUMN_NAMES = [
    "row",
    "size",
    "group",
    "order",
    "position",
    "key",
    "label",
    "draw",
    "_slot",
    "_range",
    "a.b c",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (None, None, None),
        (None, "Hello", "en"),
        (1, "", "en"),
        *[(2, "All rights reserved.", "en")] * 2,
    ]
    return table(spark, "doc_id long, text string, lang string", rows)


def normalize_rows(rows, columns):
    return sorted(repr([row[name] for name in columns]) for row in rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_input_and_overwrites_only_output_columns(name, docs):
    baseline_df = OPERATORS[name](docs)
    output_columns = [
        column for column in baseline_df.columns if column not in docs.columns
    ]
    collision_df = OPERATORS[name](
        docs.withColumns(
            {
                column: F.lit("mine")
                for column in [*output_columns, *INTERNAL_COLUMN_NAMES]
            }
        )
    )
    assert sorted(collision_df.columns) == sorted(
        [*baseline_df.columns, *INTERNAL_COLUMN_NAMES]
    )
    rows = collision_df.collect()
    assert normalize_rows(rows, baseline_df.columns) == normalize_rows(
        baseline_df.collect(), baseline_df.columns
    )
    assert normalize_rows(rows, docs.columns) == normalize_rows(
        docs.collect(), docs.columns
    )
    assert {row[column] for row in rows for column in INTERNAL_COLUMN_NAMES} == {"mine"}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(name, spark, docs, tmp_path):
    docs.limit(0).write.parquet(str(tmp_path / "empty"))
    assert OPERATORS[name](spark.read.parquet(str(tmp_path / "empty"))).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_does_not_raise(name, docs):
    # Deliberately append invalid UTF-8 bytes to the text.
    corrupted_df = docs.withColumn(
        "text", F.concat("text", F.lit(b" token=abcdef \xff\xc3").cast("string"))
    )
    OPERATORS[name](corrupted_df).write.format("noop").mode("overwrite").save()


@pytest.mark.parametrize("name", ROW_WISE_OPERATORS)
def test_plan_has_no_shuffle_and_at_most_one_python_eval(name, docs):
    plan = get_physical_plan(ROW_WISE_OPERATORS[name](docs))
    assert "Exchange" not in plan and plan.count("EvalPython") <= 1
