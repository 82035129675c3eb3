"""Queries that train and score the models on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.models.categories import predict_labels
from starloom.models.clusters import cluster_customers
from starloom.models.demand import forecast_demand
from starloom.models.lines import estimate_loss_risk, estimate_shipping_cost
from starloom.retail.model import PRODUCT
from starloom.retail.tables import StoredStar, order_lines

# Models are trained on orders before this date; the remaining orders are held out for testing.
HOLDOUT_START = date(2023, 7, 1)


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stored product's category from its name, to impute missing categories and flag incorrect ones.

    Only the words in the name are used. A product's own category is excluded from its prediction, so a mismatch is
    worth reviewing.
    """
    predictions = predict_labels(
        StoredStar(spark, data_dir)[PRODUCT.table], PRODUCT.key, "nombre", "categoria"
    )
    return predictions.withColumnRenamed("predicted", "predicted_categoria")


def shipping_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each line's shipping cost, to impute missing costs and detect overcharges.

    The features are sales, quantity, ship mode, priority and market. ``usage`` indicates whether a line was used for
    training (train), held out for testing (test), or only scored.
    """
    return estimate_shipping_cost(order_lines(spark, data_dir), HOLDOUT_START)


def loss_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each line makes a loss.

    Only features known when a discount is granted are used: the discount, quantity, category, sub-category and
    market. Lines ordered on or after `HOLDOUT_START` are held out for testing.
    """
    return estimate_loss_risk(order_lines(spark, data_dir), HOLDOUT_START)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into five clusters by recency, frequency and spend.

    Unlike quintile scores, the clusters follow natural groupings in the data. Cluster numbers are unordered.
    """
    return cluster_customers(order_lines(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units per market and category for the second half of 2023 from the previous 42 months.

    Actual units for that period are held out from the model and returned alongside the forecast, so that its error
    can be measured.
    """
    return forecast_demand(
        order_lines(spark, data_dir),
        first_month=date(2020, 1, 1),
        history_months=42,
        horizon=6,
    )
