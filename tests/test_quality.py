"""Data quality tests: job outputs and small hand-computed cases."""

import pytest

from starloom.quality import integrity
from starloom.quality.cleansing import cleanse_export
from starloom.quality.drift import measure_drift
from starloom.quality.lines import CLEAN_LINES, QUARANTINED_LINES, split_by_rules
from starloom.reports.queries import sales_bridge
from starloom.retail.model import SALES_STAR
from starloom.retail.tables import StoredStar, order_lines
from starloom.sources.warehouse import scratch_warehouse
from tests.support import collect_sorted_rows, table


@pytest.fixture(scope="module")
def lines(spark, awkward_data):
    return order_lines(spark, awkward_data)


def test_each_line_is_written_once_as_clean_or_quarantined(spark, lines):
    tables = split_by_rules(lines, scratch_warehouse(spark))
    assert collect_sorted_rows(
        tables[CLEAN_LINES].union(tables[QUARANTINED_LINES].drop("broken_rules"))
    ) == collect_sorted_rows(lines)
    assert tables[QUARANTINED_LINES].where("size(broken_rules) = 0").isEmpty()


def test_rejected_lines_preserve_source_row_and_list_failed_lookups(
    spark, lines, awkward_data
):
    tables = integrity.load_validated_facts(
        lines, StoredStar(spark, awkward_data), SALES_STAR, scratch_warehouse(spark)
    )
    rejected_df = tables[integrity.REJECTED_LINES]
    not_loaded_df = lines.join(tables[integrity.ACCEPTED_FACTS], "row_id", "left_anti")
    assert collect_sorted_rows(rejected_df, "source_row.*") == collect_sorted_rows(
        not_loaded_df
    )
    for unmatched, ambiguous in collect_sorted_rows(
        rejected_df, "unmatched_lookups", "ambiguous_lookups"
    ):
        assert (
            set() < {*unmatched, *ambiguous} <= {link.role for link in SALES_STAR.links}
        )


def test_lines_are_deduplicated_after_normalization(spark, lines):
    # The mis-encoded and misspelled city names are synthetic test data.
    locations = [
        ("Köln", "NW", "05408"),
        ("KÃ¶ln", "NW", "5408"),
        (" KÖLN", "NW", "05408"),
        ("Koln", "NW", "5408"),
        ("Köln", None, "5408"),
    ]
    rows = [
        dict(zip(["row_id", "city", "state", "postal_code"], (i, *location)))
        for i, location in enumerate(locations)
    ]
    cleansed_df = cleanse_export(table(spark, lines.schema.toDDL(), rows))
    expected = [(0, "Köln", "05408"), (3, "Koln", "05408"), (4, "Köln", "5408")]
    assert collect_sorted_rows(cleansed_df, "row_id", "city", "postal_code") == expected


def test_drift_is_total_variation_distance(spark):
    old_df, new_df = (
        table(spark, "label string", zip(labels)) for labels in ("aabc", ["a", None])
    )
    assert collect_sorted_rows(measure_drift(old_df, new_df, ["label"])) == [
        ("label", 1, 2, None, 0.5)
    ]
    assert collect_sorted_rows(
        measure_drift(old_df, old_df.union(old_df), ["label"]), "drift"
    ) == [(0.0,)]
    assert collect_sorted_rows(
        measure_drift(old_df, new_df.limit(0), ["label"]), "vanished_labels", "drift"
    ) == [(3, None)]


def test_sales_bridge_reconciles_year_over_year_change(spark, awkward_data):
    bridges = sales_bridge(spark, awkward_data).collect()
    assert bridges
    for _, _, prior_sales, *effects, total_sales in bridges:
        assert prior_sales + sum(effects) == pytest.approx(total_sales, abs=0.001)
