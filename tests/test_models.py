"""Model tests: holdout performance, baseline comparisons and edge cases."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.models import queries
from starloom.models.categories import predict_labels
from starloom.models.clusters import cluster_customers
from starloom.models.demand import forecast_demand
from starloom.models.lines import estimate_loss_risk, estimate_shipping_cost
from starloom.retail.model import parse_line_date
from starloom.retail.tables import order_lines
from tests.support import assert_same_rows, run_duckdb_query, collect_sorted_rows, table

CUTOFF = queries.HOLDOUT_START


def test_category_prediction_meets_accuracy_threshold(spark, medium_data):
    predictions = queries.category_prediction(spark, medium_data).toPandas()
    labelled = predictions.dropna(subset="categoria")
    assert [(len(predictions),)] == run_duckdb_query(
        medium_data, "SELECT count(nombre) FROM stored_products"
    )
    assert set(predictions.predicted_categoria) <= set(labelled.categoria)
    assert (labelled.categoria == labelled.predicted_categoria).mean() >= 0.7


def test_prediction_does_not_leak_own_label(either_session):
    def predict(*rows):
        products = table(
            either_session,
            "id long, name string, label string",
            [(n, *row) for n, row in enumerate(rows)],
        )
        return [
            row[-1]
            for row in collect_sorted_rows(
                predict_labels(products, "id", "name", "label")
            )
        ]

    pans = [("Pan", "Kitchen")] * 4
    hoses = [("Long hose", "Garden")] * 3
    edge_cases = [
        ("one of a kind", "Lonely"),
        ("HOSE!", None),
        ("", None),
        (None, None),
    ]
    assert predict(*pans, *hoses, *edge_cases) == ["Kitchen"] * 4 + ["Garden"] * 3 + [
        "Kitchen",
        "Garden",
        "Kitchen",
    ]
    assert predict(("Pan", "Kitchen"), ("Pot", None)) == [None, "Kitchen"]
    assert predict(("Pot", None)) == [None]


def test_shipping_cost_model_beats_median_baseline(spark, medium_data):
    predictions = queries.shipping_cost_model(spark, medium_data).toPandas()
    train, test = (
        predictions[predictions.usage == usage] for usage in ("train", "test")
    )
    baseline_mae = (test.shipping_cost - train.shipping_cost.median()).abs().mean()
    assert (test.shipping_cost - test.predicted_cost).abs().mean() <= 0.5 * baseline_mae


def test_loss_risk_model_meets_auc_and_brier_score_thresholds(spark, medium_data):
    predictions = queries.loss_risk_model(spark, medium_data).toPandas()
    train, test = (
        predictions[predictions.usage == usage].astype({"is_loss": bool})
        for usage in ("train", "test")
    )
    loss_count = test.is_loss.sum()
    loss_rank_sum = test.loss_probability.rank()[test.is_loss].sum()
    roc_auc = (
        (loss_rank_sum - loss_count * (loss_count + 1) / 2)
        / loss_count
        / (len(test) - loss_count)
    )
    assert roc_auc >= 0.85
    baseline_brier_score = ((train.is_loss.mean() - test.is_loss) ** 2).mean()
    assert (
        (test.loss_probability - test.is_loss) ** 2
    ).mean() <= 0.7 * baseline_brier_score


@pytest.mark.parametrize(
    "model, target, highest",
    [
        (estimate_shipping_cost, "shipping_cost", math.inf),
        (estimate_loss_risk, "profit", 1),
    ],
)
def test_models_score_edge_cases_without_holdout_leakage(
    spark, awkward_data, model, target, highest
):
    def score_and_validate(df):
        scores = [(row[0], row[-1]) for row in model(df, CUTOFF).collect()]
        assert len(scores) == df.count() and all(
            math.isfinite(score) and 0 <= score <= highest for _, score in scores
        )
        return dict(scores)

    lines = order_lines(spark, awkward_data)
    masked_lines = lines.withColumn(
        target, F.when(parse_line_date("order_date") < F.lit(CUTOFF), F.col(target))
    )
    assert score_and_validate(lines) == pytest.approx(
        score_and_validate(masked_lines), rel=1e-6
    )
    score_and_validate(lines.withColumn(target, F.lit(1.0)))
    score_and_validate(lines.withColumn(target, F.when(F.col("row_id") == 1, 1.0)))


def test_models_learn_high_cardinality_features_with_tied_frequencies(spark):
    lines = spark.range(10_000).selectExpr(
        "id AS row_id",
        "if(id < 9750, '1-1-2022', '8-1-2023') AS order_date",
        "'Label ' || id % 250 AS sub_category",
        "sub_category AS ship_mode",
        "if(id % 2 = 0, -1D, 1D) AS profit",
        "if(id % 2 = 0, 10D, 2D) AS shipping_cost",
        *(f"'same' AS {name}" for name in ("category", "market", "order_priority")),
        *(f"1D AS {name}" for name in ("sales", "quantity", "discount")),
    )
    risks = estimate_loss_risk(lines, CUTOFF).where("usage = 'test'").collect()
    assert len(risks) == 250 and all(
        abs(row.loss_probability - row.is_loss) < 0.05 for row in risks
    )
    costs = estimate_shipping_cost(lines, CUTOFF).where("usage = 'test'").collect()
    assert [row.predicted_cost for row in costs] == pytest.approx(
        [row.shipping_cost for row in costs], rel=0.01
    )


def test_clusters_have_low_within_cluster_variance(spark, medium_data):
    result = queries.customer_clusters(spark, medium_data).toPandas()
    rfm_query = """
        SELECT customer_id, max(max(day)) OVER () - max(day), count(DISTINCT order_id), coalesce(sum(sales), 0)
        FROM (SELECT *, strptime(order_date, '%m-%d-%Y')::DATE AS day FROM order_lines)
        WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY customer_id
    """
    assert_same_rows(
        result.drop(columns="cluster_no").itertuples(index=False),
        run_duckdb_query(medium_data, rfm_query),
    )
    log_features = np.log1p(
        result[["recency_days", "order_count", "total_sales"]].clip(lower=0).to_numpy()
    )
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    clusters = result.cluster_no.to_numpy()
    assert set(clusters) == set(range(5))
    squared_distances = (
        (points[:, None] - [points[clusters == i].mean(0) for i in range(5)]) ** 2
    ).sum(2)
    assert (squared_distances.argmin(1) == clusters).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), clusters].sum()
        <= 0.4 * (points**2).sum()
    )


def test_single_customer_forms_single_cluster(spark, small_data):
    result = cluster_customers(
        order_lines(spark, small_data).withColumn("customer_id", F.lit("only"))
    )
    assert collect_sorted_rows(result, "customer_id", "recency_days", "cluster_no") == [
        ("only", 0, 0)
    ]


def test_demand_forecast_captures_trend_and_seasonality(spark):
    def monthly_units(step):
        return (1000 + 20 * step) * (3 if step % 12 == 11 else 1)

    rows = [
        ("m", "c", f"{step % 12 + 1}-15-{2020 + step // 12}", monthly_units(step))
        for step in range(42)
    ]
    rows += [
        ("m", "returns", "1-1-2020", -5),
        ("m", "c", "7-1-2023", 7),
        ("m", "new", "7-1-2023", 1),
        (None, "c", "1-1-2020", 9),
    ]
    lines = table(
        spark, "market string, category string, order_date string, quantity long", rows
    )
    forecast = collect_sorted_rows(forecast_demand(lines, date(2020, 1, 1), 42, 6))
    assert [row[1:4] for row in forecast[:2]] == [
        ("c", date(2023, 7, 1), 7),
        ("c", date(2023, 8, 1), 0),
    ]
    assert [row[-1] for row in forecast] == pytest.approx(
        [*map(monthly_units, range(42, 48)), *[0] * 6], rel=0.02
    )


@pytest.mark.parametrize(
    ("data", "share_of_error"), [("medium_data", 1.0), ("large_data", 0.7)]
)
def test_demand_forecast_beats_historical_mean_baseline(
    spark, data, share_of_error, request
):
    data_dir = request.getfixturevalue(data)
    mean_query = """
        SELECT market, category, sum(quantity) / 42 FROM order_lines
        WHERE strptime(order_date, '%m-%d-%Y') BETWEEN '2020-01-01' AND '2023-06-30' GROUP BY ALL
    """
    means = {
        (market, category): mean
        for market, category, mean in run_duckdb_query(data_dir, mean_query)
    }
    forecast = queries.demand_forecast(spark, data_dir).collect()
    baseline_error = sum(
        abs(row.actual_units - means[row.market, row.category]) for row in forecast
    )
    assert (
        sum(abs(row.actual_units - row.forecast_units) for row in forecast)
        <= share_of_error * baseline_error
    )


def split_purchases_at_cutoff(data_dir):
    """Return each customer's purchased products, split into before and on or after the cutoff."""
    before, after = defaultdict(set), defaultdict(set)
    query = "SELECT customer_id, product_id, strptime(order_date, '%m-%d-%Y')::DATE FROM order_lines"
    for customer, product, order_date in run_duckdb_query(data_dir, query):
        if None not in (customer, product, order_date):
            (before if order_date < CUTOFF else after)[customer].add(product)
    return before, after


def recommend_reference(history):
    """Yield exact random-walk recommendations, with probabilities as integers over a common denominator."""
    buyers = defaultdict(list)
    for customer, purchased in history.items():
        for product in purchased:
            buyers[product].append(customer)
    denominator = math.lcm(*map(len, buyers.values())) * math.lcm(
        *map(len, history.values())
    )
    for customer, purchased in sorted(history.items()):
        buyer_weights, scores = Counter(), Counter()
        for product in purchased:
            buyer_weights.update(
                dict.fromkeys(buyers[product], denominator // len(buyers[product]))
            )
        for buyer, weight in buyer_weights.items():
            scores.update(dict.fromkeys(history[buyer], weight // len(history[buyer])))
        ranked = sorted(
            buyers.keys() - purchased,
            key=lambda product: (-scores[product], -len(buyers[product]), product),
        )
        yield from (
            (customer, rank, product)
            for rank, product in enumerate(ranked[:10], start=1)
        )
