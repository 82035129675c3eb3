"""Tests that compare approximate queries with exact results."""

from collections import Counter, defaultdict

import pytest
from starloom.quality import queries as quality
from starloom.reports.queries import approx_customer_reach
from starloom.retail.tables import order_lines
from tests.support import run_duckdb_query


@pytest.fixture(
    params=[("spark", "medium_data"), ("as_if_large", "awkward_data")],
    ids=["ordinary", "awkward"],
)
def inputs(request):
    return tuple(map(request.getfixturevalue, request.param))


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_member_counts_are_within_tolerance(inputs):
    keys = {
        "product": "product_id",
        "customer": "customer_id",
        "geography": "region, country, state, city, market, coalesce(postal_code, 'N/A')",
        "order_detail": "ship_mode, order_priority",
        "order": "order_id",
    }
    actual = quality.approx_member_counts(*inputs).collect()
    assert {row.dimension_name for row in actual} == set(keys)
    for name, line_count, estimate in actual:
        values = run_duckdb_query(inputs[1], f"SELECT {keys[name]} FROM order_lines")
        assert line_count == len(values) and is_within_tolerance(
            estimate, len(set(values))
        )


def test_approx_sales_quantiles_are_within_rank_tolerance(inputs):
    sales_by_group = dict(
        run_duckdb_query(
            inputs[1],
            "SELECT sub_category, list(sales) FROM order_lines WHERE sales IS NOT NULL GROUP BY ALL",
        )
    )
    actual = quality.approx_sales_quantiles(*inputs).collect()
    assert len(actual) == 6 * len(sales_by_group)
    for group, percentile, line_count, estimate in actual:
        sales = sales_by_group[group]
        assert line_count == len(sales) and estimate in sales
        assert (
            sum(amount < estimate for amount in sales)
            <= (percentile / 100 + 0.002) * line_count
        )
        assert (
            sum(amount <= estimate for amount in sales)
            >= (percentile / 100 - 0.002) * line_count
        )


def test_approx_hot_keys_finds_frequent_values_within_tolerance(inputs):
    lines = run_duckdb_query(
        inputs[1], f"SELECT {', '.join(quality.CANDIDATE_KEYS)} FROM order_lines"
    )
    exact_counts = Counter(
        key for line in lines for key in zip(quality.CANDIDATE_KEYS, line)
    )
    actual = quality.approx_hot_keys(*inputs).collect()
    assert {row[:2] for row in actual} >= {
        key for key, count in exact_counts.items() if count >= 0.01 * len(lines)
    }
    for column, value, estimate, total in actual:
        assert total == len(lines) and exact_counts[column, value] >= 0.005 * total
        assert abs(estimate - exact_counts[column, value]) <= 0.0025 * total


def test_approx_customer_reach_is_within_tolerance(inputs):
    query = """
        SELECT id_cliente, mercado, anio, mes
        FROM stored_facts JOIN stored_dates ON id_tiempo = id_fecha_orden
        LEFT JOIN stored_locations USING (id_ubicgeografica)
        WHERE id_cliente IS NOT NULL
    """
    groups = defaultdict(list)
    for customer, *rollup_keys in run_duckdb_query(inputs[1], query):
        for depth, grain in enumerate(["all", "market", "year", "month"]):
            groups[(grain, *rollup_keys[:depth], *[None] * (3 - depth))].append(
                customer
            )
    actual = approx_customer_reach(*inputs).collect()
    assert len(actual) == len(groups)
    for *group, line_count, estimate in actual:
        assert line_count == len(groups[tuple(group)]) and is_within_tolerance(
            estimate, len(set(groups[tuple(group)]))
        )
