"""Maintenance jobs, each run against a scratch copy of the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import map_concurrently
from starloom.maintenance.archive import archive_facts, member_usage
from starloom.maintenance.feed import (
    SUMMARY,
    build_summary,
    filter_inserts,
    merge_feed,
    refresh_summary,
)
from starloom.maintenance.history import (
    VERSIONED_SALES,
    load_versioned_sales,
    segment_at_shipping,
    segment_history,
)
from starloom.maintenance.journal import JOURNAL, post_corrections
from starloom.maintenance.loads import extend_dimension, load_feed_inserts
from starloom.maintenance.months import (
    MONTHLY_LINES,
    initialize_monthly_lines,
    reload_months,
)
from starloom.maintenance.star import (
    repair_orphan_keys,
    load_increment,
    merge_duplicate_members,
    rekey_dimensions,
    sample_star,
)
from starloom.plans.facts import flatten_star
from starloom.plans.model import Dimension
from starloom.retail.model import (
    CUSTOMER,
    EXPORT,
    GEOGRAPHY,
    PRODUCT,
    SALES,
    SALES_STAR,
    SALES_STAR_BY_EVENT,
)
from starloom.retail.tables import (
    StoredStar,
    export_records,
    lowercase_column_names,
    order_feed,
    order_lines,
    table_path,
)
from starloom.sources.warehouse import Warehouse, scratch_table, scratch_warehouse


def _copy_dimension_to_scratch(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> Warehouse:
    return scratch_warehouse(
        spark, {dimension.table: StoredStar(spark, data_dir)[dimension.table]}
    )


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment history with validity periods (SCD Type 2).

    The history is derived from order dates, using the segment on each day's last line. Periods are contiguous: each
    ends on the day that the next begins.
    """
    return scratch_table(
        "customer_history", segment_history(order_lines(spark, data_dir))
    )


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with its customer's segment as of the ship date.

    The customer dimension stores only the first segment seen. This lookup uses the segment from the customer's latest
    order on or before the ship date, or null if there is none.
    """
    return segment_at_shipping(order_lines(spark, data_dir))


def fact_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's measures with the key of the customer version valid on the order date.

    The versions are those of `dim_customer_history`, with surrogate keys added. Historical sales by segment are
    therefore unaffected when a customer changes segment.
    """
    warehouse = scratch_warehouse(spark)
    load_versioned_sales(warehouse, order_lines(spark, data_dir))
    return warehouse.read(VERSIONED_SALES)


def dimension_duplicate_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts after deduplicating dimension members by natural key.

    Duplicate members cause join fan-out in later loads and split totals. The member with the lowest surrogate key is
    kept, and facts that reference its duplicates are remapped to it.
    """
    warehouse = scratch_warehouse(spark)
    merge_duplicate_members(StoredStar(spark, data_dir).opened(), SALES_STAR, warehouse)
    return lowercase_column_names(warehouse.read(SALES))


def fact_orphan_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts with null and orphan foreign keys remapped to each dimension's unknown member.

    A tool that queries the star with inner joins would otherwise drop those facts and understate sales.
    """
    warehouse = scratch_warehouse(spark)
    repair_orphan_keys(StoredStar(spark, data_dir).opened(), SALES_STAR, warehouse)
    return lowercase_column_names(warehouse.read(SALES))


def fact_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts rekeyed to product and customer dimensions rebuilt from the export.

    This preserves facts that predate the export when those dimensions are rebuilt. A fact whose member is unknown
    or no longer exported keeps its measures and gets a null key.
    """
    warehouse = scratch_warehouse(spark)
    star = StoredStar(spark, data_dir)
    rekey_dimensions(
        star, order_lines(spark, data_dir), SALES_STAR, [PRODUCT, CUSTOMER], warehouse
    )
    return lowercase_column_names(warehouse.read(SALES))


def star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts added by incrementally loading the feed's inserts into the stored star.

    New dimension members are added first, so only a missing or unparseable date produces a null key. Each event is
    loaded exactly once, even if it is redelivered or the job is rerun.
    """
    warehouse = scratch_warehouse(spark, StoredStar(spark, data_dir).opened())
    return lowercase_column_names(
        load_increment(
            warehouse, filter_inserts(order_feed(spark, data_dir)), SALES_STAR_BY_EVENT
        )
    )


def star_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts of a development copy of the star containing a 10% sample of complete orders.

    Sampling depends only on the order number, so it is deterministic. The copy's dimensions contain exactly the
    members that its facts reference.
    """
    warehouse = scratch_warehouse(spark)
    sample_star(
        StoredStar(spark, data_dir).opened(),
        SALES_STAR,
        warehouse,
        unit="orden_ID",
        fraction=0.1,
    )
    return lowercase_column_names(warehouse.read(SALES))


def star_archive(
    spark: SparkSession, data_dir: str, cutoff: date = date(2021, 1, 1)
) -> DataFrame:
    """Archive orders before the cutoff and return each dimension member's live and archived fact counts.

    An order is archived only if all its lines predate the cutoff. The archive gets a copy of the members it references,
    and the live star retires those referenced only by archived orders. Members that were already unused stay live.
    """
    live = scratch_warehouse(spark, StoredStar(spark, data_dir).opened())
    archive = scratch_warehouse(spark)
    archive_facts(
        live, archive, SALES_STAR, unit="orden_ID", role="order_date", before=cutoff
    )
    usage = member_usage(SALES_STAR, live=live.snapshot(), archive=archive.snapshot())
    return usage.withColumnRenamed("archive_facts", "archived_facts")


def star_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the stored star into one wide table with the export's 23 columns.

    Intended for tools that cannot join. There is one row per fact; a null or orphan key produces null attributes, and
    the postal code placeholder is converted back to null.
    """
    return scratch_table(
        "sales_wide",
        flatten_star(SALES_STAR, StoredStar(spark, data_dir).opened(), EXPORT.names),
    )


def feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines after merging the feed's inserts, updates and deletes.

    The result is the source for the next refresh. Each line's latest change is applied, with ties broken by the
    highest event ID, so delivery order does not matter.
    """
    warehouse = scratch_warehouse(
        spark,
        {"order_lines": order_lines(spark, data_dir).select("row_id", *EXPORT.names)},
    )
    merge_feed(warehouse, "order_lines", order_feed(spark, data_dir))
    return warehouse.read("order_lines")


def fact_correction_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's changes as bookings and reversals, posted on the date of each change.

    A correction reverses the line's previous amounts and books the new ones, so totals by posting date never change
    once reported. The export and the journal together reconcile to the current lines.
    """
    warehouse = scratch_warehouse(spark)
    post_corrections(
        warehouse, order_lines(spark, data_dir), order_feed(spark, data_dir)
    )
    return warehouse.read(JOURNAL)


def summary_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and sales by month and category, built from the export and refreshed from the feed.

    Each changed line is subtracted from its old group and added to its new one, which brings the summary up to date
    without a full recomputation.
    """
    warehouse = scratch_warehouse(spark)
    lines = order_lines(spark, data_dir)
    build_summary(warehouse, lines)
    refresh_summary(warehouse, lines, order_feed(spark, data_dir))
    return warehouse.read(SUMMARY).withColumn(
        "total_sales", F.col("total_sales").cast("double")
    )


def fact_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's origin, line count and sales after overwriting the months covered by the export.

    Lines are partitioned by order month, so a reload leaves older history untouched. Lines without a date go to the
    ``unknown`` partition.
    """
    warehouse = scratch_warehouse(spark)
    initialize_monthly_lines(warehouse, StoredStar(spark, data_dir))
    reload_months(warehouse, order_lines(spark, data_dir))
    months = warehouse.read(MONTHLY_LINES).groupBy("order_month", "origin")
    return months.agg(F.count("*").alias("lines"), F.sum("sales").alias("total_sales"))
