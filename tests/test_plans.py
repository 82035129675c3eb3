"""Physical plan tests: scans and shuffles in the main jobs."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.deliveries.inspection import count_null_tokens
from starloom.operators.flows import flow_along
from starloom.plans.dimensions import find_members
from starloom.plans.facts import build_fact
from starloom.reports.sales import build_margin_cube
from starloom.retail.model import CUSTOMER, EXPORT, SALES_STAR
from starloom.retail.tables import StoredStar, export_records, order_lines
from starloom.sources.csv_files import CsvFiles
from tests.support import (
    assert_plan_scales,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    count_shuffled_rows,
    table,
)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def get_scanned_columns(plan):
    """Return the columns read by the plan's first scan."""
    return re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])


def test_dimension_prunes_columns_and_aggregates_before_sorting(spark, small_data):
    plan = get_physical_plan(
        find_members(order_lines(spark, small_data), SALES_STAR, CUSTOMER)
    )
    assert get_scanned_columns(plan) == [
        "row_id",
        "customer_id",
        "customer_name",
        "segment",
    ]
    first_stage = plan.rpartition("Exchange")[2]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage


def test_facts_are_not_shuffled_when_dimensions_are_small(spark, small_data):
    facts = build_fact(
        order_lines(spark, small_data), SALES_STAR, StoredStar(spark, small_data)
    )
    assert "hashpartitioning" not in get_physical_plan(facts)


def test_small_batch_filters_large_dimension_before_shuffle(spark):
    model = replace(SALES_STAR, links=(SALES_STAR.link("customer"),), carried={})
    customers = spark.range(2_000_000).selectExpr(
        "id AS id_cliente", "string(nullif(id div 2, 5)) AS cliente_ID"
    )
    batch = table(spark, "customer_id string", zip(["7", "7", None, "new"]))
    facts = build_fact(
        batch, model, {CUSTOMER.table: customers}, on_repeated_key="lowest"
    )
    scan_stage = (
        get_physical_plan(facts).partition("Range")[0].rpartition("Exchange")[2]
    )
    assert "LeftSemi" in scan_stage
    assert collect_sorted_rows(facts) == [(None,), (10,), (14,), (14,)]


def test_csv_records_are_parsed_without_shuffle(spark, small_data):
    assert "hashpartitioning" not in get_physical_plan(
        CsvFiles(export_records(spark, small_data)).typed(EXPORT)
    )


def test_many_files_are_not_broadcast_regardless_of_compression(spark):
    records = spark.range(60_000).selectExpr(
        "id div 2 AS file_id", "id % 2 AS record_no"
    )
    files = CsvFiles(
        records.withColumn("raw", F.lit(",".join(EXPORT.headers).encode()))
    )
    assert "Broadcast" not in get_physical_plan(files.text(EXPORT)) + get_physical_plan(
        count_null_tokens(files)
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = get_physical_plan(build_margin_cube(StoredStar(spark, small_data)))
    assert get_scanned_columns(plan) == [
        "id_producto",
        "id_cliente",
        "monto_ventas",
        "desceunto",
        "ganancia",
    ]
    assert "IsNotNull(monto_ventas)" in plan and "IsNotNull(ganancia)" in plan


def test_large_graph_iteration_does_not_reshuffle_edges(as_if_large):
    edges = as_if_large.range(100).selectExpr(
        "id % 7 AS node", "id AS target", "1D AS share"
    )
    with flow_along(edges, 100) as propagate:
        plan = get_physical_plan(
            propagate(as_if_large.range(7).selectExpr("id AS node", "1D AS value"))
        )
    assert (
        "Exchange"
        not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
    )


def test_graph_iteration_bounds_shuffled_rows_per_node_with_many_partitions(
    as_if_large,
):
    edges = as_if_large.range(400 * 400).selectExpr(
        "id % 400 AS node", "id div 400 AS target", "1D AS share"
    )
    values = as_if_large.range(400).selectExpr("id AS node", "1D AS value")
    result = []
    with settings(as_if_large, {"spark.sql.shuffle.partitions": "100"}), flow_along(
        edges, 400
    ) as propagate:
        assert (
            count_shuffled_rows(
                as_if_large,
                lambda: result.extend(collect_sorted_rows(propagate(values))),
            )
            < 400 * 50
        )
    assert result == [(node, 400.0) for node in range(400)]


def test_unscalable_plans_are_detected(as_if_large, small_data):
    lines = order_lines(as_if_large, small_data).select("row_id")
    numbered_df = lines.select(F.row_number().over(Window.orderBy("row_id")))
    for df in (numbered_df, lines.join(F.broadcast(lines), "row_id")):
        with pytest.raises(AssertionError):
            assert_plan_scales(df)
