"""Predict a label from the words in a name using naive Bayes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import map_concurrently
from starloom.functions.text import distinct_words
from starloom.operators.lookup import Lookup, join_lookups
from starloom.sources.scratch import materialize

# Smoothing pseudocount added to every word, distributed across labels in proportion to their priors.
_PRIOR_PSEUDOCOUNT = 4.0
# Sentinel token that cannot occur in a name. It is added to every row so that the most common labels are
# candidates even for rows with no known words.
_ALL_NAMES_TOKEN = ""


def predict_labels(
    df: DataFrame, key_col: str, name_col: str, label_col: str
) -> DataFrame:
    """Return the key, label and ``predicted`` label for every row with a non-null name.

    Labelled rows get leave-one-out predictions. The model consists only of counts, so subtracting a row's own words
    and label gives exactly the model trained on all other rows. A prediction is null only if no other row has a label.
    """
    tokenized = df.where(F.isnotnull(name_col)).select(
        key_col, label_col, distinct_words(name_col).alias("words")
    )
    word_counts, labelled_count = _count_words_by_label(
        tokenized.where(F.isnotnull(label_col)).withColumnRenamed(
            label_col, "candidate"
        )
    )
    tokens = tokenized.select(
        key_col,
        label_col,
        F.explode(F.array_append("words", _ALL_NAMES_TOKEN)).alias("word"),
    )

    own_count = F.equal_null("candidate", label_col).cast("long")
    other_count = labelled_count - F.isnotnull(label_col).cast("long")
    prior = F.when(
        F.col("examples") > own_count, (F.col("examples") - own_count) / other_count
    )
    word_score = F.log1p(
        F.greatest(F.col("sightings") - own_count, F.lit(0))
        / (_PRIOR_PSEUDOCOUNT * prior)
    )
    # Sum as decimals so that ties, and therefore predictions, do not depend on row order.
    score = F.log(F.first(prior)) + F.sum(word_score.cast("decimal(8,5)"))
    best_label = F.min_by(
        "candidate",
        F.when(F.isnotnull("score"), F.struct(-F.col("score"), "candidate")),
    )
    return (
        join_lookups(
            tokens,
            Lookup(word_counts, ["word"], ["candidate", "sightings", "examples"]),
        )
        .groupBy(key_col, label_col, "candidate")
        .agg(score.alias("score"))
        .groupBy(key_col, label_col)
        .agg(best_label.alias("predicted"))
    )


def _count_words_by_label(labelled_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the model's count table and the number of training rows.

    ``sightings`` is the row count per word and label, and ``examples`` is the row count per label.
    """
    label_counts = labelled_df.groupBy("candidate").agg(F.count("*").alias("examples"))
    word_counts = (
        labelled_df.select(F.explode("words").alias("word"), "candidate")
        .groupBy("word", "candidate")
        .agg(F.count("*").alias("sightings"))
    )
    label_counts, word_counts = map_concurrently(
        labelled_df.sparkSession, materialize, [label_counts, word_counts]
    )
    # With no supporting words, only the most common label can win, or the runner-up if leave-one-out demotes the first.
    top_labels = label_counts.orderBy(F.desc("examples"), "candidate").limit(2)
    counts_with_fallback = word_counts.union(
        top_labels.select(F.lit(_ALL_NAMES_TOKEN), "candidate", F.lit(0))
    )
    model_counts = materialize(
        join_lookups(
            counts_with_fallback, Lookup(label_counts, ["candidate"], ["examples"])
        )
    )
    return model_counts, label_counts.agg(F.sum("examples")).first()[0] or 0
