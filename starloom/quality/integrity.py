"""Key and referential integrity checks for any star schema, and validation of source lookups against it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.flags import true_condition_names
from starloom.functions.money import cents_or_zero
from starloom.operators.lookup import Lookup, join_lookups
from starloom.plans.dimensions import current_members, natural_key_exprs
from starloom.plans.facts import keys_by_natural_key, get_referenced_keys
from starloom.plans.model import Calendar, Dimension, Link, StarModel, Tables
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Snapshot, Warehouse

ACCEPTED_FACTS = "accepted_facts"
REJECTED_LINES = "held_back_lines"


def check_dimension_keys(star: Tables, model: StarModel) -> DataFrame:
    """Report each dimension's member count, surrogate key range, duplicate natural keys and unreferenced members."""

    def summarize_dimension(dimension: Dimension | Calendar) -> DataFrame:
        referenced = get_referenced_keys(star[model.fact], model, dimension).withColumn(
            "is_used", F.lit(True)
        )
        key_stats = (
            star[dimension.table]
            .join(referenced, dimension.key, "left")
            .groupBy(*dimension.natural_columns)
            .agg(
                F.count("*").alias("members"),
                F.min(dimension.key).alias("min_key"),
                F.max(dimension.key).alias("max_key"),
                F.count_if(F.isnull("is_used")).alias("unused_members"),
            )
        )
        member_count = _sum_or_zero("members")
        return key_stats.agg(
            F.lit(dimension.table).alias("table_name"),
            member_count.alias("members"),
            F.min("min_key").alias("min_key"),
            F.max("max_key").alias("max_key"),
            (
                (member_count == 0)
                | ((F.min("min_key") == 1) & (F.max("max_key") == member_count))
            ).alias("is_dense"),
            F.count_if(F.col("members") > 1).alias("repeated_natural_keys"),
            _sum_or_zero("unused_members").alias("unused_members"),
        )

    return reduce(DataFrame.union, map(summarize_dimension, model.dimensions))


def check_foreign_keys(star: Tables, model: StarModel, amount_col: str) -> DataFrame:
    """For each foreign key, count the facts where it is null or orphaned, and sum ``amount_col`` over the orphans.

    Facts are scanned once and aggregated by key before any join, so hot keys cannot skew the join.
    """
    foreign_keys = [link.foreign_key for link in model.links]
    key_usage = (
        star[model.fact]
        .select(
            F.array(*foreign_keys).alias("keys"),
            cents_or_zero(amount_col).alias("amount"),
        )
        .select("amount", F.posexplode("keys").alias("link_no", "key"))
        .groupBy("link_no", "key")
        .agg(F.count("*").alias("facts"), F.sum("amount").alias("amount"))
    )
    key_dfs = (
        star[link.dimension.table].select(F.lit(i), link.dimension.key)
        for i, link in enumerate(model.links)
    )
    dim_keys = (
        reduce(DataFrame.union, key_dfs)
        .toDF("link_no", "key")
        .withColumn("is_known", F.lit(True))
    )
    is_orphan = F.isnotnull("key") & F.isnull("is_known")
    totals = (
        key_usage.join(dim_keys, ["link_no", "key"], "left")
        .groupBy("link_no")
        .agg(
            F.sum("facts").alias("facts"),
            F.sum(F.when(F.isnull("key"), F.col("facts"))).alias("null_facts"),
            F.sum(F.when(is_orphan, F.col("facts"))).alias("orphan_facts"),
            F.count_if(is_orphan).alias("orphan_keys"),
            F.sum(F.when(is_orphan, F.col("amount")))
            .cast("double")
            .alias("orphan_sales"),
        )
    )
    key_names = F.posexplode(F.lit(foreign_keys)).alias("link_no", "key_column")
    return (
        totals.sparkSession.range(1)
        .select(key_names)
        .join(totals, "link_no", "left")
        .fillna(0)
        .drop("link_no")
    )


def audit_lookups(source: DataFrame, star: Tables, model: StarModel) -> DataFrame:
    """For each lookup independently, count rows with zero, one or multiple matches, and extra rows from fan-out."""

    def audit_link(link: Link) -> DataFrame:
        natural_key = natural_key_exprs(source, link, strict_dates=False)
        source_keys = source.select(*natural_key.values(), F.lit(1), F.lit(0))
        dim_keys = current_members(star[link.dimension.table]).select(
            *natural_key, F.lit(0), F.lit(1)
        )
        if isinstance(link.dimension, Calendar):
            dim_keys = dim_keys.where(F.isnotnull(link.dimension.day))
        combined = source_keys.union(dim_keys).toDF(*natural_key, "lines", "matches")
        counts = combined.groupBy(*natural_key).agg(
            F.sum("lines").alias("lines"), F.sum("matches").alias("matches")
        )
        line_count = F.col("lines")
        match_count = F.col("matches")
        return counts.agg(
            F.lit(link.role).alias("lookup_name"),
            _sum_or_zero(F.when(match_count == 0, line_count)).alias("unmatched_lines"),
            _sum_or_zero(F.when(match_count == 1, line_count)).alias("single_lines"),
            _sum_or_zero(F.when(match_count > 1, line_count)).alias("multiple_lines"),
            _sum_or_zero(F.when(match_count > 1, line_count * (match_count - 1))).alias(
                "extra_rows"
            ),
        )

    return reduce(DataFrame.union, map(audit_link, model.links))


def load_validated_facts(
    source: DataFrame, star: Tables, model: StarModel, warehouse: Warehouse
) -> Snapshot:
    """Publish rows whose lookups each match exactly one member to `ACCEPTED_FACTS`, and reject the rest.

    `REJECTED_LINES` lists each row's ``unmatched_lookups`` and ``ambiguous_lookups``, and keeps its ``source_row`` so
    it can be reprocessed once the dimensions are fixed. A missing or unparseable date yields a null key and does not
    reject the row. Lookups never duplicate rows.
    """
    lookups, unmatched, ambiguous = [], {}, {}
    for link in model.links:
        dimension = link.dimension
        matches_col = f"_matches_{link.role}"
        is_calendar = isinstance(dimension, Calendar)
        natural_key = natural_key_exprs(source, link, strict_dates=False)
        dim_keys = keys_by_natural_key(star[dimension.table], dimension)
        output_cols = {
            link.foreign_key: F.when(F.col("matches") == 1, F.col(dimension.key)),
            matches_col: "matches",
        }
        lookups.append(
            Lookup(dim_keys, natural_key, output_cols, match_nulls=not is_calendar)
        )
        requires_match = (
            F.isnotnull(natural_key[dimension.day]) if is_calendar else F.lit(True)
        )
        unmatched[link.role] = F.isnull(matches_col) & requires_match
        ambiguous[link.role] = F.col(matches_col) > 1
    is_accepted = F.size("unmatched_lookups") + F.size("ambiguous_lookups") == 0
    checked = materialize(
        join_lookups(source, *lookups)
        .withColumn("unmatched_lookups", true_condition_names(**unmatched))
        .withColumn("ambiguous_lookups", true_condition_names(**ambiguous))
        .select(
            model.position,
            *(link.foreign_key for link in model.links),
            *(
                F.col(column).alias(name)
                for name, column in model.carried.items()
                if name != model.position
            ),
            "unmatched_lookups",
            "ambiguous_lookups",
            F.when(~is_accepted, F.struct(*source.columns)).alias("source_row"),
        )
    )
    accepted = checked.where(is_accepted).drop(
        "unmatched_lookups", "ambiguous_lookups", "source_row"
    )
    return warehouse.replace(
        {ACCEPTED_FACTS: accepted, REJECTED_LINES: checked.where(~is_accepted)}
    )


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
