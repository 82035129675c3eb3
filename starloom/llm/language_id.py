"""Language identification: train a byte-level convolutional network on labelled documents and apply it to a corpus."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.hashing import stable_fraction
from starloom.llm.batches import as_text, with_computed_columns
from starloom.llm.byte_network import ByteNetwork
from starloom.llm.words import to_utf8_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
_LETTER = r"\p{L}"
_EXCERPT_CHARS = 400


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its output language labels. ``network`` is None when ``languages`` is empty."""

    languages: list[str]
    network: ByteNetwork | None


def train_language_model(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    steps: int = 400,
    filters: int = 16,
    seed: int = 0,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a `ByteNetwork` on at most ``max_examples`` documents, roughly balanced across languages.

    Documents and their 400-character excerpts are sampled by text hash, so the model is independent of row order and
    partitioning, and duplicates count once. Rows with a null label or no letters are ignored; if none remain, the
    model is empty. Increase ``filters`` (per kernel width) and ``steps`` when training on many languages.
    """
    df = labelled_df.select(
        as_text(text).alias("text"), F.col(label).cast("string").alias("label")
    ).dropna()
    label_counts = df.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label} holds more than {MAX_LANGUAGES} values; these are not languages"
        )
    examples = (
        _sample_excerpts(df, dict(label_counts), max_examples, seed).collect()
        if label_counts
        else []
    )
    if not examples:
        return LanguageModel([], None)
    languages, labels = np.unique(
        np.array([example.label for example in examples], object), return_inverse=True
    )
    network = ByteNetwork(len(languages), filters=filters, seed=seed)
    network.fit([example.excerpt.encode() for example in examples], labels, steps)
    return LanguageModel(languages.tolist(), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns with each document's predicted language and its score.

    The score is the language's mean probability over the full text, so mixed-language documents score lower. Ties
    are broken by language name. The result is ``und`` with score 0 if the text is null or has no letters, or if the
    model is empty. Only the text column is used, so duplicate rows get the same result. Empty input yields no rows.
    """
    return with_computed_columns(
        docs,
        partial(_predict_batch, model),
        [as_text(text)],
        "lang_pred string, score double",
    )


def _sample_excerpts(
    df: DataFrame, label_counts: dict[str, int], max_examples: int, seed: int
) -> DataFrame:
    fractions = {
        label: max_examples / len(label_counts) / count
        for label, count in label_counts.items()
    }
    fraction = F.create_map(
        *(F.lit(value) for entry in fractions.items() for value in entry)
    )[F.col("label")]
    sampled_df = df.withColumn("draw", stable_fraction("text", seed) / fraction).where(
        "draw < 1"
    )
    start = stable_fraction("text", seed + 1) * F.greatest(
        F.length("text") - _EXCERPT_CHARS + 1, F.lit(1)
    )
    excerpt = F.substring("text", start.cast("int") + 1, _EXCERPT_CHARS)
    excerpts_df = sampled_df.select("draw", "label", excerpt.alias("excerpt"))
    return (
        excerpts_df.where(F.col("excerpt").rlike(_LETTER))
        .distinct()
        .orderBy(*excerpts_df.columns)
        .limit(max_examples)
    )


def _predict_batch(model: LanguageModel, texts: pa.Array) -> dict:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)
    if model.network and has_letter.any():
        probabilities = model.network.predict(to_utf8_bytes(texts.filter(has_letter)))
        languages[has_letter] = np.array(model.languages, object)[
            probabilities.argmax(axis=1)
        ]
        scores[has_letter] = probabilities.max(axis=1)
    return {"lang_pred": languages, "score": scores}
