"""Train/test splits and regression on numeric and categorical features, for the models that score export lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import fold_spelling
from starloom.operators.lookup import Lookup, join_lookups
from starloom.retail.model import parse_line_date
from starloom.sources.scratch import materialize, materialize_counted

_RIDGE = 1e-4
# Precision of the prior that shrinks each categorical effect towards 0, so that rare values have less influence.
_PRIOR_PRECISION = 2.0


def usage(target_col: str, cutoff: date) -> Column:
    """Return 'train' before the cutoff, 'test' on or after it, or 'score' if the target or order date is missing."""
    is_before_cutoff = F.when(
        F.isnotnull(target_col), parse_line_date("order_date") < F.lit(cutoff)
    )
    return (
        F.when(is_before_cutoff, "train")
        .when(~is_before_cutoff, "test")
        .otherwise("score")
    )


def with_prediction(
    lines: DataFrame,
    target: Column,
    numeric_features: Sequence[Column],
    categorical_cols: Sequence[str],
    family: str,
) -> DataFrame:
    """Fit a "gaussian" or "binomial" regression and add its ``prediction``, or null if there are no training lines.

    A first model is fitted on the numeric features and their missing-value indicators. Each categorical value is then
    encoded as an effect estimated from its residuals, and the final model uses these effects as additional features.
    This covers every value regardless of cardinality. Categorical values are matched ignoring case and spacing; null
    or unseen values have no effect.
    """
    numeric_values = [
        *(F.coalesce(feature, F.lit(0.0)) for feature in numeric_features),
        *map(F.isnull, numeric_features),
    ]
    normalized_cols = {f"_{name}": fold_spelling(name) for name in categorical_cols}
    input_cols = {
        "_numbers": F.array(*(value.cast("double") for value in numeric_values)),
        **normalized_cols,
    }
    prepared_df = lines.withColumns(input_cols)
    # Collapse identical lines into one weighted row, so that fitting only iterates over distinct values.
    weighted_df = (
        prepared_df.where("usage = 'train'")
        .groupBy(*input_cols, target.cast("double").alias("label"))
        .count()
    )
    train_df, train_count = materialize_counted(weighted_df)
    if not train_count:
        return lines.withColumn("prediction", F.lit(None).cast("double"))

    regression = GeneralizedLinearRegression(
        family=family, weightCol="count", regParam=_RIDGE, tol=1e-2
    )
    numeric_df = train_df.withColumn("features", array_to_vector("_numbers"))
    effects = materialize(
        _estimate_label_effects(
            regression.fit(numeric_df).transform(numeric_df),
            list(normalized_cols),
            family,
        )
    )

    def with_features(df: DataFrame) -> DataFrame:
        lookups = (
            Lookup(
                effects.where(F.col("name") == name), {"value": name}, {name: "effect"}
            )
            for name in normalized_cols
        )
        features = F.concat("_numbers", F.array(*map(F.zeroifnull, normalized_cols)))
        return (
            join_lookups(df, *lookups)
            .withColumn("features", array_to_vector(features))
            .drop(*input_cols)
        )

    return (
        regression.fit(materialize(with_features(train_df)))
        .transform(with_features(prepared_df))
        .drop("features")
    )


def _estimate_label_effects(
    predictions: DataFrame, categorical_cols: list[str], family: str
) -> DataFrame:
    """Estimate the ``effect`` of each categorical column ``name`` and ``value`` with one Newton step from zero."""
    prediction = F.col("prediction")
    weight = F.col("count")
    hessian = prediction * (1 - prediction) if family == "binomial" else F.lit(1.0)
    effect = F.sum(weight * (F.col("label") - prediction)) / (
        F.sum(weight * hessian) + _PRIOR_PRECISION
    )
    unpivoted = predictions.unpivot(
        ["label", "prediction", "count"], categorical_cols, "name", "value"
    ).dropna(subset="value")
    return unpivoted.groupBy("name", "value").agg(effect.alias("effect"))
