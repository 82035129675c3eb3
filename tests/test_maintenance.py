"""Tests for the side effects and idempotency of maintenance jobs."""

import math
from datetime import date

import pytest
from starloom.maintenance import feed as feed_jobs
from starloom.maintenance import star as star_jobs
from starloom.plans.dimensions import UNKNOWN
from starloom.quality.integrity import check_dimension_keys, check_foreign_keys
from starloom.reports.facts import get_dated_sales
from starloom.retail.model import CUSTOMER, SALES, SALES_STAR, SALES_STAR_BY_EVENT
from starloom.retail.tables import StoredStar, order_feed, order_lines
from starloom.sources.warehouse import StagedChange, scratch_warehouse
from starloom.statements import get_statements
from tests.exports import read_published_star
from tests.support import assert_same_rows, run_duckdb_query, collect_sorted_rows, table


@pytest.fixture(scope="module")
def star(spark, awkward_data):
    return StoredStar(spark, awkward_data).opened()


@pytest.fixture(scope="module")
def lines(spark, awkward_data):
    return order_lines(spark, awkward_data)


@pytest.fixture(scope="module")
def feed(spark, awkward_data):
    return order_feed(spark, awkward_data)


def test_orphan_repair_assigns_unknown_member_and_is_idempotent(spark, star):
    warehouse = scratch_warehouse(spark)
    star_jobs.repair_orphan_keys(star, SALES_STAR, warehouse)
    repaired = read_published_star(warehouse)
    checks = check_foreign_keys(warehouse.snapshot(), SALES_STAR, "monto_ventas")
    assert collect_sorted_rows(checks, "null_facts", "orphan_facts") == [(0, 0)] * 6
    assert repaired[CUSTOMER.table][:-1] == collect_sorted_rows(star[CUSTOMER.table])
    assert set(repaired[CUSTOMER.table][-1][1:]) == {UNKNOWN}
    assert repaired["d_tiempo"][-1][1:] == (date(9999, 12, 31), 0, 0, 0, UNKNOWN)
    star_jobs.repair_orphan_keys(warehouse.snapshot(), SALES_STAR, warehouse)
    assert read_published_star(warehouse) == repaired


def test_orphan_repair_is_reversible_and_relinks_late_arriving_members(spark, star):
    key = (
        star[SALES]
        .join(star[CUSTOMER.table], CUSTOMER.key)
        .agg({CUSTOMER.key: "min"})
        .first()[0]
    )
    key_filter = f"{CUSTOMER.key} = {key}"
    warehouse = scratch_warehouse(
        spark, {**star, CUSTOMER.table: star[CUSTOMER.table].where(f"NOT {key_filter}")}
    )
    star_jobs.repair_orphan_keys(warehouse.snapshot(), SALES_STAR, warehouse)
    assert warehouse.read(SALES).where(key_filter).isEmpty()
    assert collect_sorted_rows(
        get_dated_sales(warehouse.snapshot()), "ordered_on"
    ) == collect_sorted_rows(get_dated_sales(star), "ordered_on")
    with warehouse.change() as change:
        change.append(CUSTOMER.table, star[CUSTOMER.table].where(key_filter))
    star_jobs.repair_orphan_keys(warehouse.snapshot(), SALES_STAR, warehouse)
    assert (
        warehouse.read(SALES).where(key_filter).count()
        == star[SALES].where(key_filter).count()
    )
    star_jobs.restore_orphan_keys(warehouse.snapshot(), SALES_STAR, warehouse)
    assert collect_sorted_rows(warehouse.read(SALES)) == collect_sorted_rows(
        star[SALES]
    )


def test_incremental_load_is_idempotent_after_interruption(
    spark, star, feed, monkeypatch
):
    warehouse = scratch_warehouse(spark, star)
    inserts = feed_jobs.filter_inserts(feed)
    append = StagedChange.append
    before = read_published_star(warehouse)

    def interrupt_ledger_append(change, name, df):
        if name == SALES_STAR.ledger:
            raise KeyboardInterrupt
        return append(change, name, df)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StagedChange, "append", interrupt_ledger_append)
        star_jobs.load_increment(warehouse, inserts, SALES_STAR_BY_EVENT)
    assert read_published_star(warehouse) == before
    new_facts = collect_sorted_rows(
        star_jobs.load_increment(warehouse, inserts, SALES_STAR_BY_EVENT).drop(
            "event_id"
        )
    )
    after = read_published_star(warehouse)
    assert_same_rows(after[SALES], before[SALES] + new_facts)
    for key_index, link in enumerate(SALES_STAR.links):
        members = after[link.dimension.table]
        assert set(before[link.dimension.table]) <= set(members)
        assert {fact[key_index] for fact in new_facts} <= {
            None,
            *(member[0] for member in members),
        }
    assert star_jobs.load_increment(warehouse, inserts, SALES_STAR_BY_EVENT).isEmpty()
    assert read_published_star(warehouse) == after


def test_merge_deduplicates_members_and_records_removed_keys(spark, star):
    warehouse = scratch_warehouse(spark)
    star_jobs.merge_duplicate_members(star, SALES_STAR, warehouse)
    deduplicated = read_published_star(warehouse)
    assert set(
        collect_sorted_rows(
            check_dimension_keys(warehouse.snapshot(), SALES_STAR),
            "repeated_natural_keys",
        )
    ) == {(0,)}
    removed = {
        (name, row[0])
        for name in SALES_STAR.tables[:-1]
        for row in set(collect_sorted_rows(star[name])) - set(deduplicated[name])
    }
    assert removed and removed == set(
        collect_sorted_rows(warehouse.read(star_jobs.KEY_MAP), "table_name", "old_key")
    )
    star_jobs.merge_duplicate_members(warehouse.snapshot(), SALES_STAR, warehouse)
    assert read_published_star(warehouse) == deduplicated


def test_sample_contains_complete_orders_and_only_referenced_members(spark, star):
    def sample(tables):
        warehouse = scratch_warehouse(spark)
        star_jobs.sample_star(tables, SALES_STAR, warehouse, "orden_ID", 0.1)
        return read_published_star(warehouse)

    order_index = SALES_STAR.fact_columns.index("orden_ID")
    facts = collect_sorted_rows(star[SALES])
    sampled = sample(star)
    order_ids, sampled_ids = (
        {fact[order_index] for fact in rows} for rows in (facts, sampled[SALES])
    )
    assert (
        abs(len(sampled_ids) - len(order_ids) / 10)
        <= 1.5 * math.sqrt(len(order_ids)) + 1
    )
    assert sampled[SALES] == [
        fact for fact in facts if fact[order_index] in sampled_ids
    ]
    for dimension in SALES_STAR.dimensions:
        referenced_keys = {
            fact[SALES_STAR.links.index(link)]
            for fact in sampled[SALES]
            for link in SALES_STAR.links_to(dimension)
        }
        assert sampled[dimension.table] == [
            member
            for member in collect_sorted_rows(star[dimension.table])
            if member[0] in referenced_keys
        ]
    subset_sample = sample(
        {**star, SALES: star[SALES].where("orden_ID > 'O'").repartition(3)}
    )
    assert subset_sample[SALES] == [
        fact for fact in sampled[SALES] if (fact[order_index] or "") > "O"
    ]


def test_merge_feed_is_idempotent(spark, lines, feed, awkward_data):
    warehouse = scratch_warehouse(spark, {"lines": lines})
    for _ in range(2):
        feed_jobs.merge_feed(warehouse, "lines", feed)
    assert_same_rows(
        warehouse.read("lines").collect(),
        run_duckdb_query(awkward_data, get_statements()["feed_merge"]),
    )


def test_summary_refresh_handles_overlapping_out_of_order_batches(
    spark, lines, feed, awkward_data
):
    warehouse = scratch_warehouse(spark)
    feed_jobs.build_summary(warehouse, lines)
    for batch_filter in ("op = 'delete'", "event_id % 2 = 0", "true", "op = 'insert'"):
        feed_jobs.refresh_summary(warehouse, lines, feed.where(batch_filter))
    summary = [
        (*group, float(sales))
        for *group, sales in warehouse.read(feed_jobs.SUMMARY).collect()
    ]
    assert_same_rows(
        summary,
        run_duckdb_query(awkward_data, get_statements()["summary_incremental_refresh"]),
    )
