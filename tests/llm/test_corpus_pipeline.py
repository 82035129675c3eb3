"""Tests for the corpus pipeline on documents with injected defects. The documents and the credential are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, keep_known_languages, main, run_and_publish, run
from starloom import open_warehouse
from starloom.llm.pieces import decode_pieces
from starloom.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, generate_text
from tests.support import collect_sorted_rows, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_QUESTION = generate_text(500, 25)
CLEAN_DOCS = {
    doc_id: (generate_text(doc_id, 3000, lang), lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 8)
}
DIRTY_DOCS = {
    100: ("404 - 500 !!!", "north"),
    101: (None, None),
    102: CLEAN_DOCS[0],
    103: (CLEAN_DOCS[3][0] + " more", "north"),
    104: (
        f"{generate_text(104, 50)} {BENCHMARK_QUESTION.upper()} {generate_text(105, 50)}",
        "north",
    ),
    105: (f"{generate_text(106, 50)} password = 'hunter22' ends", "north"),
    106: (generate_text(107, 50, "east"), None),
}


def create_documents_df(spark, docs):
    rows = (
        (doc_id, text, lang, "web", text and len(text) or 0)
        for doc_id, (text, lang) in docs
    )
    return table(spark, DOCUMENT_SCHEMA, rows)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    create_documents_df(spark, (CLEAN_DOCS | DIRTY_DOCS).items()).write.parquet(
        str(path / "documents.parquet")
    )
    table(spark, "item_id long, text string", [(1, BENCHMARK_QUESTION)]).write.parquet(
        str(path / "benchmark.parquet")
    )
    return str(path)


def test_each_stage_removes_expected_defects_and_preserves_schema(spark, folder):
    docs, affected_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in STAGES[:-1]:
        cleaned_docs = materialize(stage(spark, docs, folder))
        assert cleaned_docs.dtypes == docs.dtypes
        affected_ids.append(
            sorted(
                row[0]
                for row in set(collect_sorted_rows(docs))
                - set(collect_sorted_rows(cleaned_docs))
            )
        )
        docs = cleaned_docs
    assert affected_ids == [[100, 101], [102, 103], [104], [105]]
    assert docs.where("n_chars != length(text)").isEmpty()


def test_output_decodes_to_cleaned_text(spark, folder, piece_model):
    expected = {doc_id: text for doc_id, (text, _) in CLEAN_DOCS.items()}
    expected |= {
        105: DIRTY_DOCS[105][0].replace("hunter22", "[REDACTED]"),
        106: DIRTY_DOCS[106][0],
    }
    assert (
        dict(
            collect_sorted_rows(
                decode_pieces(run(spark, folder), piece_model), "doc_id", "text"
            )
        )
        == expected
    )


def test_failed_job_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch, capsys
):
    def fail(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error("stopped").cast("string"))

    failing_stages = [(name, fail) for name, _ in STAGES]
    monkeypatch.setattr("corpus_pipeline.STAGES", STAGES[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="stopped"):
        run_and_publish(spark, folder, str(tmp_path))
    monkeypatch.setattr("corpus_pipeline.STAGES", failing_stages[:2] + STAGES[2:])
    capsys.readouterr()
    main([folder, str(tmp_path)])
    assert json.loads(capsys.readouterr().out) == dict(
        zip(dict(STAGES), [29, 27, 26, 26, 26])
    )
    encoded = open_warehouse(spark, str(tmp_path)).snapshot()["sentencepiece_encoding"]
    assert collect_sorted_rows(encoded.where("n_pieces > 0"), "doc_id") == [
        (doc_id,) for doc_id in [*CLEAN_DOCS, 105, 106]
    ]


@pytest.mark.parametrize(
    ("number", "rows_kept"), [(0, 16), (1, 9), (2, 27), (3, 27), (4, 27)]
)
def test_stage_handles_edge_cases_column_name_collisions_and_empty_input(
    spark, folder, number, rows_kept
):
    stage = STAGES[number][1]
    edge_case_docs = create_documents_df(
        spark,
        [
            (doc_id or None, (text, "north"))
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ]
        * 2,
    )
    extra_columns = [
        "row",
        "score",
        "lang_pred",
        "fingerprint",
        "n_hit",
        "spans",
        "secrets",
        "redacted_text",
    ]
    docs = edge_case_docs.union(table(spark, DOCUMENT_SCHEMA, [{}])).withColumns(
        {name: F.lit("mine") for name in extra_columns}
    )
    result = materialize(stage(spark, docs, folder))
    assert (
        collect_sorted_rows(result, *extra_columns)
        == [("mine",) * len(extra_columns)] * rows_kept
    )
    empty_result = stage(spark, materialize(docs.limit(0)), folder)
    assert empty_result.dtypes == result.dtypes and empty_result.collect() == []


def test_language_filter_keeps_texts_with_letters_when_corpus_is_unlabeled(
    spark, folder
):
    docs = create_documents_df(
        spark, enumerate([("words", None), ("123", None), (None, None)])
    )
    assert collect_sorted_rows(keep_known_languages(spark, docs, folder), "text") == [
        ("words",)
    ]
