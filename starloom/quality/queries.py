"""Data quality checks on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dependencies import compute_dependency_strengths
from starloom.operators.near_matches import find_near_matches
from starloom.plans.dimensions import natural_key_exprs
from starloom.plans.facts import flatten_star
from starloom.plans.model import Dimension
from starloom.quality import integrity
from starloom.quality.cleansing import MANUAL_ENTRY_COLUMNS, cleanse_export
from starloom.quality.conflicts import (
    find_attribute_conflicts,
    find_hierarchy_conflicts,
)
from starloom.quality.drift import measure_drift
from starloom.quality.lines import QUARANTINED_LINES, find_outliers, split_by_rules
from starloom.quality.profiling import (
    estimate_members,
    estimate_percentiles,
    find_hot_values,
    profile_columns,
)
from starloom.quality.reconciliation import diff_lines, reconcile_daily_totals
from starloom.quality.spelling import (
    find_mojibake,
    find_spelling_variants,
    group_identities,
)
from starloom.quality.suggestion import suggest_roles, suggestions_to_dataframe
from starloom.retail.model import (
    CUSTOMER,
    NUMBER_COLUMNS,
    PRODUCT,
    SALES_STAR,
    TEXT_COLUMNS,
)
from starloom.retail.tables import (
    STORED_NAMES,
    StoredStar,
    lowercase_column_names,
    order_lines,
)
from starloom.sources.warehouse import scratch_table, scratch_warehouse

CANDIDATE_KEYS = ("order_id", "customer_id", "product_id", "city", "postal_code")
REPORTING_LABELS = (
    "ship_mode",
    "order_priority",
    "segment",
    "category",
    "sub_category",
    "market",
    "country",
)
HIERARCHY_PAIRS = (
    ("sub_category", "category"),
    ("city", "state"),
    ("state", "country"),
    ("country", "market"),
)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 23 export columns: null counts, distinct counts, lengths and ranges.

    Run this before modelling a new export. Counts are exact. Text columns report min and max length, and numeric
    columns report min and max value.
    """
    return profile_columns(order_lines(spark, data_dir), TEXT_COLUMNS, NUMBER_COLUMNS)


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the functional dependency from each candidate key to every other text column.

    ``strength`` is the fraction of lines that have the most frequent value for their key. A strength close to 1 means
    the column belongs in that key's dimension.
    """
    pairs = [
        (key, column)
        for key in CANDIDATE_KEYS
        for column in TEXT_COLUMNS
        if column != key
    ]
    return compute_dependency_strengths(order_lines(spark, data_dir), pairs).drop(
        "keys"
    )


def star_model_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a star schema role for each export column from its values alone, with supporting statistics.

    Functionally dependent columns form a dimension, and ``rolls_up_to`` gives their hierarchy.
    `starloom.quality.suggestion.to_model` converts the suggestions into a buildable model.
    """
    return suggestions_to_dataframe(spark, suggest_roles(order_lines(spark, data_dir)))


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and customers with conflicting attribute values, and show which value a load keeps.

    A load silently keeps the first line's value. ``overruled_lines`` counts the lines with a different value; null
    counts as a value.
    """
    pairs = [
        (key, attribute)
        for dimension in (PRODUCT, CUSTOMER)
        for key in dimension.natural_key.values()
        for attribute in dimension.attributes.values()
    ]
    return find_attribute_conflicts(order_lines(spark, data_dir), pairs, "row_id")


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sub-categories, cities, states and countries that roll up to more than one parent.

    Their sales appear under several parents in a drill-down. ``usual_parent`` is the most frequent parent, and
    ``other_lines`` counts the lines with a different one.
    """
    return find_hierarchy_conflicts(order_lines(spark, data_dir), HIERARCHY_PAIRS)


def encoding_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mojibake in the export and return the repaired values.

    UTF-8 text decoded as Latin-1 creates a duplicate dimension member alongside the correct spelling. Each distinct
    value is listed per column, with its line count.
    """
    return find_mojibake(order_lines(spark, data_dir), TEXT_COLUMNS)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each variant of a customer ID, product ID, ship mode or city to its canonical spelling.

    Spellings that differ only in case or whitespace would load as separate dimension members. The most frequent
    spelling is canonical, with ties broken by first occurrence.
    """
    return find_spelling_variants(
        order_lines(spark, data_dir), MANUAL_ENTRY_COLUMNS, "row_id"
    )


def export_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the export: repair mojibake, standardize spellings, restore leading zeros and deduplicate lines.

    Loads compare text exactly, so refresh from this table to keep data entry errors from creating duplicate dimension
    members.
    """
    return scratch_table("cleansed_lines", cleanse_export(order_lines(spark, data_dir)))


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer names with an edit distance of 1 or 2.

    These are merge candidates for manual review. Names are compared without normalization, and every such pair is
    found regardless of where the edits occur.
    """
    return find_near_matches(order_lines(spark, data_dir).select("customer_name")).toDF(
        "name_a", "name_b", "distance"
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that are linked by shared names and may belong to the same customer.

    Links are transitive. Each group is identified by its smallest ID, and an ID with no links forms a group of its
    own.
    """
    return group_identities(
        order_lines(spark, data_dir), "customer_id", "customer_name"
    )


def line_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate order lines and return one row per quarantined line and violated rule.

    Lines with missing keys or measures, invalid or reversed dates, or an out-of-range quantity or discount are
    quarantined. All others are written to a clean table for loading.
    """
    output_tables = split_by_rules(
        order_lines(spark, data_dir), scratch_warehouse(spark)
    )
    return output_tables[QUARANTINED_LINES].select(
        "row_id", F.explode("broken_rules").alias("rule_name")
    )


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose quantity is an outlier within their sub-category.

    These are likely data entry errors. An outlier is more than three interquartile ranges beyond the exact quartiles
    ``q1`` and ``q3``.
    """
    lines = order_lines(spark, data_dir).select("row_id", "sub_category", "quantity")
    return find_outliers(lines, "sub_category", "quantity")


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored dimensions for surrogate key gaps, duplicate natural keys and unused members.

    Gaps and unused members are harmless, but a duplicate natural key causes join fan-out in a fact load.
    `dimension_duplicate_merge` repairs it.
    """
    checks = integrity.check_dimension_keys(
        StoredStar(spark, data_dir).opened(), SALES_STAR
    )
    return checks.replace(STORED_NAMES, subset=["table_name"])


def fact_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored facts for null and orphaned foreign keys, and total the affected sales.

    Returns one row per foreign key. ``orphan_sales`` covers facts whose key matches no dimension row;
    `fact_orphan_repair` assigns them a member.
    """
    checks = integrity.check_foreign_keys(
        StoredStar(spark, data_dir).opened(), SALES_STAR, "monto_ventas"
    )
    return checks.withColumn("key_column", F.lower("key_column"))


def lookup_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each lookup of a fact load against the stored dimensions.

    Run this before `fact_sales`. It counts the lines that would match zero, one or multiple members, and the extra
    rows that duplicate members would produce.
    """
    return integrity.audit_lookups(
        order_lines(spark, data_dir), StoredStar(spark, data_dir).opened(), SALES_STAR
    )


def lookup_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a validated fact load and return each line's resolved keys, failed lookup counts and load status.

    A line is rejected if any lookup is unmatched or ambiguous, so the joins never fan out.
    """
    star = StoredStar(spark, data_dir).opened()
    output_tables = integrity.load_validated_facts(
        order_lines(spark, data_dir), star, SALES_STAR, scratch_warehouse(spark)
    )
    keys = ["row_id", *(link.foreign_key for link in SALES_STAR.links)]
    rejected = output_tables[integrity.REJECTED_LINES].select(
        *keys,
        F.size("unmatched_lookups").cast("long").alias("unmatched"),
        F.size("ambiguous_lookups").cast("long").alias("ambiguous"),
        F.lit(False).alias("accepted"),
    )
    accepted = output_tables[integrity.ACCEPTED_FACTS].select(
        *keys, F.lit(0), F.lit(0), F.lit(True)
    )
    return lowercase_column_names(rejected.union(accepted))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily control totals between the export and the stored star.

    A day is ``balanced`` if line counts match and sales agree to the cent; other days need reloading. Lines and facts
    without a valid date are grouped under a null date.
    """
    return reconcile_daily_totals(
        order_lines(spark, data_dir), StoredStar(spark, data_dir)
    )


def fact_line_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that differ between the export and the stored facts.

    Facts have no primary key, so lines are grouped by order, product, customer, quantity and sales, and counted on
    each side. A corrected amount appears as one row for the old value and one for the new.
    """
    return diff_lines(order_lines(spark, data_dir), StoredStar(spark, data_dir))


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure categorical drift between the export and the stored star, to catch a partial export before loading.

    ``drift`` ranges from 0 (identical distributions) to 1 (no values in common).
    """
    stored = flatten_star(SALES_STAR, StoredStar(spark, data_dir), REPORTING_LABELS)
    return measure_drift(stored, order_lines(spark, data_dir), REPORTING_LABELS)


def approx_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each dimension and the number of distinct orders.

    Takes a single scan and is intended for sizing a refresh. Estimates are usually within 1%.
    """
    lines = order_lines(spark, data_dir)
    links = (link for link in SALES_STAR.links if isinstance(link.dimension, Dimension))
    natural_keys = {
        link.role: list(natural_key_exprs(lines, link).values()) for link in links
    }
    return estimate_members(lines, {**natural_keys, "order": ["order_id"]})


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of line sales amounts for each sub-category.

    Returns the 1st, 25th, 50th, 75th, 95th and 99th percentiles without sorting the lines. Each is an observed
    amount.
    """
    return estimate_percentiles(
        order_lines(spark, data_dir), "sub_category", "sales", [1, 25, 50, 75, 95, 99]
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that would skew a lookup join.

    Includes every value on at least 1% of lines and none below 0.5%. Null counts as a value and is often the hottest.
    """
    return find_hot_values(
        order_lines(spark, data_dir), CANDIDATE_KEYS, min_share=0.0075
    )
