"""Regression models that predict shipping cost and loss risk for every export line."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.models.features import usage, with_prediction

_CENT = 0.01
_MAX_COST = 1e21


def estimate_shipping_cost(lines: DataFrame, cutoff: date) -> DataFrame:
    """Return each line's ``predicted_cost`` from a model trained on the lines ordered before the cutoff.

    Cost is modelled as a power of the line's size times factors for mode, priority and market, which is log-linear.
    Fitting in log space also keeps outliers from dominating. Returns cost the same as sales of equal size.
    """
    lines = lines.withColumn("usage", usage("shipping_cost", cutoff))
    size_features = [
        _log_amount(F.abs("sales")),
        _log_amount(F.abs(F.col("quantity").cast("double"))),
    ]
    log_cost = _log_amount(F.greatest("shipping_cost", F.lit(0.0)))
    lines = with_prediction(
        lines,
        log_cost,
        size_features,
        ["ship_mode", "order_priority", "market"],
        "gaussian",
    )
    predicted_cost = F.least(
        F.greatest(F.exp("prediction") - _CENT, F.lit(0.0)), F.lit(_MAX_COST)
    )
    return lines.select(
        "row_id", "usage", "shipping_cost", predicted_cost.alias("predicted_cost")
    )


def estimate_loss_risk(lines: DataFrame, cutoff: date) -> DataFrame:
    """Predict each line's ``loss_probability`` by logistic regression on features known when its discount is set."""
    lines = lines.withColumns(
        {"usage": usage("profit", cutoff), "is_loss": F.col("profit") < 0}
    )
    categorical_cols = ["category", "sub_category", "market"]
    lines = with_prediction(
        lines, F.col("is_loss"), _discount_terms(), categorical_cols, "binomial"
    )
    return lines.select(
        "row_id",
        "usage",
        "is_loss",
        F.coalesce("prediction", F.lit(0.5)).alias("loss_probability"),
    )


def _discount_terms() -> list[Column]:
    """Return the discount, its square, and terms for returns and zero quantities, where discounts act differently."""
    raw_discount = F.col("discount")
    # A discount above 1 was entered as a percentage.
    discount = (
        F.when(raw_discount > 100, 1.0)
        .when(raw_discount > 1, raw_discount / 100)
        .when(raw_discount < 0, 0.0)
        .otherwise(raw_discount)
    )
    is_return = (F.col("quantity") < 0).cast("double")
    is_zero_quantity = (F.col("quantity") == 0).cast("double")
    return [
        discount,
        discount * discount,
        is_return,
        is_return * discount,
        is_zero_quantity,
    ]


def _log_amount(amount: Column) -> Column:
    return F.log(amount + _CENT)
