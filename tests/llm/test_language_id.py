"""Test ByteNetwork gradients and language identification accuracy on held-out data."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.byte_network import ByteNetwork
from starloom.llm.language_id import identify_languages, train_language_model
from starloom.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    make_documents,
    generate_text,
)
from tests.support import table

SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 40, language), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    return table(
        spark,
        SCHEMA,
        [
            *rows,
            *[rows[0]] * 50,
            (None, "north"),
            ("123", "digits"),
            ("unlabelled", None),
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, steps=60)


def test_gradients_match_finite_differences():
    network = ByteNetwork(classes=3, filters=4, window=12)
    windows = np.random.default_rng(1).integers(97, 123, (6, 12), np.uint8)
    labels = np.arange(6) % 3

    def compute_perturbed_loss(weights, index, delta):
        weights[index] += delta
        loss = -np.log(
            network.classify(windows)[np.arange(6), labels].astype(float)
        ).mean()
        weights[index] -= delta
        return loss

    for weights, gradient in zip(
        network.weights, network.gradients(windows, labels), strict=True
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        numerical_gradient = (
            compute_perturbed_loss(weights, index, 1e-3)
            - compute_perturbed_loss(weights, index, -1e-3)
        ) / 2e-3
        assert gradient[index] == pytest.approx(numerical_gradient, rel=0.05)


def test_classifies_unseen_texts(spark, model):
    texts = [
        generate_text(seed, 12, language)
        for language in SYLLABLES
        for seed in range(100, 140)
    ]
    assert model.languages == sorted(SYLLABLES)
    predictions = collect_by_doc_id(
        identify_languages(make_documents(spark, texts), model), "lang_pred"
    )
    assert predictions == [language for language in SYLLABLES for _ in range(40)]


def test_mixed_text_gets_majority_language_with_lower_score(spark, model):
    mixed_text = (
        f"{generate_text(7, 10_000, 'north')} {generate_text(7, 30_000, 'south')}"
    )
    language, score = collect_by_doc_id(
        identify_languages(make_documents(spark, [mixed_text]), model),
        "lang_pred",
        "score",
    )[0]
    assert language == "south" and 0.7 < score < 0.85


def test_texts_without_letters_are_undetermined(odd_docs, model):
    for text, (language, score) in zip(
        EDGE_CASE_TEXTS,
        collect_by_doc_id(identify_languages(odd_docs, model), "lang_pred", "score"),
    ):
        if any(map(str.isalpha, text or "")):
            assert language in SYLLABLES and 0.33 < score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_all_texts_are_undetermined_without_training_labels(spark):
    docs = table(spark, SCHEMA, [("words", None), (None, "north")])
    assert {
        row.lang_pred
        for row in identify_languages(docs, train_language_model(docs)).collect()
    } == {"und"}


def test_training_sample_is_bounded_and_independent_of_partitioning(
    labelled, monkeypatch
):
    samples = []
    monkeypatch.setattr(
        ByteNetwork, "fit", lambda _, texts, *args: samples.append(texts)
    )
    for df in (labelled.coalesce(1), labelled.repartition(7)):
        train_language_model(df, max_examples=20)
    assert (
        samples[0] == samples[1] and 8 <= len(set(samples[0])) == len(samples[0]) <= 20
    )


def test_query_is_accurate_without_leaking_held_out_labels(
    spark, medium_data, tmp_path
):
    docs = read_table(spark, medium_data, "documents")
    true_labels = dict(docs.select("doc_id", "lang").collect())
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    mislabelled_df = docs.withColumn(
        "lang",
        F.when(F.col("doc_id").isin(held_out_ids), "leaked").otherwise(F.col("lang")),
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = document_languages(spark, str(tmp_path)).collect()
    assert (
        len(predictions) == len(true_labels)
        and {row.doc_id for row in predictions if row.held_out} == held_out_ids
    )
    assert {row.lang_pred for row in predictions} <= set(true_labels.values())
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
