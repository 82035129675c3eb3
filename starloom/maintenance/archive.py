"""Move old facts from a live star schema into a self-contained archive."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import map_concurrently
from starloom.errors import WarehouseError
from starloom.maintenance.dimensions import retire_members
from starloom.operators.lookup import Lookup, join_lookups, anti_join
from starloom.plans.facts import join_dimension_attributes
from starloom.plans.model import Calendar, Dimension, StarModel, Tables
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.warehouse import StagedChange, Warehouse

# Archive table holding the most recently archived facts, which must be deleted from the live star.
LATEST_BATCH = "latest_archived_facts"
_BATCH_COUNT_KEY = "archived_batches"


def archive_facts(
    live: Warehouse,
    archive: Warehouse,
    model: StarModel,
    *,
    unit: str,
    role: str,
    before: date,
) -> int:
    """Archive each unit whose ``role`` dates are all earlier than ``before``, and return the number of facts moved.

    Facts with the same ``unit``, such as an order number, move together; those with a null unit are evaluated
    individually. A null or unknown date keeps the whole unit live. Referenced dimension members are copied to the
    archive with their surrogate keys, and those referenced only by moved facts are retired from the live star.

    The archive is committed first, and both stars keep a batch counter. If a run fails between the two commits, the
    next run completes that batch before starting another, so no facts are lost or duplicated. An archive is tied to
    one assignment of surrogate keys: start a new one after a full refresh.
    """
    if live.root.location == archive.root.location:
        raise WarehouseError("A star cannot be its own archive")
    with scratch_scope(live.spark):
        _remove_latest_batch_from_live(live, archive, model, role)
        star = live.snapshot()
        with archive.change() as change:
            moved_count = change.replace(
                LATEST_BATCH, _select_facts_to_archive(star, model, unit, role, before)
            )
            if moved_count or change.get(model.fact) is None:
                _stage_batch(change, star, model)
        _remove_latest_batch_from_live(live, archive, model, role)
    return moved_count


def member_usage(model: StarModel, **stars: Tables) -> DataFrame:
    """Return each dimension member's fact count (``NAME_facts``) and presence (``in_NAME``) in each named star."""
    parts = []
    for name, star in stars.items():
        parts.append(
            _count_references(star[model.fact], model).select(
                "*", F.lit(False), F.lit(name)
            )
        )
        for dimension in model.dimensions:
            members = star[dimension.table]
            parts.append(
                members.select(
                    F.lit(dimension.table),
                    dimension.key,
                    F.lit(0),
                    F.lit(True),
                    F.lit(name),
                )
            )
    combined = reduce(DataFrame.union, parts).toDF(
        "table_name", "member_key", "facts", "is_member", "star"
    )
    star_filters = {name: F.col("star") == name for name in stars}
    usage = combined.groupBy("table_name", "member_key").agg(
        *(
            F.sum(F.when(in_star, F.col("facts")).otherwise(0)).alias(f"{name}_facts")
            for name, in_star in star_filters.items()
        ),
        *(
            F.bool_or(in_star & F.col("is_member")).alias(f"in_{name}")
            for name, in_star in star_filters.items()
        ),
        F.bool_or("is_member").alias("is_member"),
    )
    return usage.where("is_member").drop("is_member")


def _select_facts_to_archive(
    star: Tables, model: StarModel, unit: str, role: str, before: date
) -> DataFrame:
    """Select facts before the cutoff, excluding units that also have newer or undated facts.

    To keep the join small, the lookup holds only those mixed units and is joined only to the old facts.
    """
    facts = star[model.fact]
    dated_facts = join_dimension_attributes(
        facts, model, star, **{role: {"_day": model.link(role).dimension.day}}
    )
    is_old = F.coalesce(F.col("_day") < F.lit(before), F.lit(False))
    units = dated_facts.groupBy(unit).agg(
        (F.bool_or(is_old) & F.bool_or(~is_old)).alias("_straddles")
    )
    mixed_units = Lookup(materialize(units.where("_straddles")), [unit], ["_straddles"])
    return (
        join_lookups(dated_facts.where(is_old), mixed_units)
        .where("_straddles IS NULL")
        .select(*facts.columns)
    )


def _stage_batch(archive: StagedChange, star: Tables, model: StarModel) -> None:
    batch = archive[LATEST_BATCH]
    references = materialize(_count_references(batch, model))

    def add_members(dimension: Dimension | Calendar) -> None:
        members = star[dimension.table]
        members = members.join(
            _get_referenced_keys(references, dimension), dimension.key, "left_semi"
        ).select(*members.columns)
        if (archived := archive.get(dimension.table)) is not None:
            members = materialize(
                anti_join(
                    members, archived, [dimension.key, *dimension.natural_columns]
                )
            )
            if not members.join(archived, dimension.key, "left_semi").isEmpty():
                raise WarehouseError(
                    f"{dimension.table} was renumbered since it was archived; start a new archive"
                )
        archive.append(dimension.table, members)

    map_concurrently(batch.sparkSession, add_members, model.dimensions)
    archive.append(model.fact, batch)
    if (repair_log := star.get(model.adopted)) is not None:
        archive.append(
            model.adopted,
            repair_log.exceptAll(anti_join(repair_log, batch, batch.columns)),
        )
    archive.marks[_BATCH_COUNT_KEY] = archive.mark(_BATCH_COUNT_KEY, 0) + 1


def _remove_latest_batch_from_live(
    live: Warehouse, archive: Warehouse, model: StarModel, role: str
) -> None:
    """Idempotently delete the latest archived batch from the live star. Facts on other dates are not shuffled."""
    archived = archive.snapshot()
    checkpoint_key = f"{_BATCH_COUNT_KEY}:{archive.root.location}"
    with live.change() as change:
        if change.mark(checkpoint_key, 0) == archived.mark(_BATCH_COUNT_KEY, 0):
            return
        batch = archived[LATEST_BATCH]
        date_key = model.link(role).foreign_key
        batch_dates = Lookup(
            materialize(batch.select(date_key).distinct()),
            [date_key],
            {"_concerned": F.lit(True)},
        )
        facts = join_lookups(change[model.fact], batch_dates)
        remaining = facts.where("_concerned").select(*batch.columns).exceptAll(batch)
        change.replace(
            model.fact,
            facts.where("_concerned IS NULL").select(*batch.columns).union(remaining),
        )
        live_references = _count_references(change[model.fact], model)
        unreferenced = materialize(
            _count_references(batch, model).join(
                live_references, ["table_name", "member_key"], "left_anti"
            )
        )

        def retire_unreferenced(dimension: Dimension | Calendar) -> None:
            retire_members(
                change, dimension, _get_referenced_keys(unreferenced, dimension)
            )

        map_concurrently(live.spark, retire_unreferenced, model.dimensions)
        if (repair_log := change.get(model.adopted)) is not None:
            change.replace(model.adopted, anti_join(repair_log, batch, batch.columns))
        change.marks[checkpoint_key] = archived.mark(_BATCH_COUNT_KEY, 0)


def _count_references(facts: DataFrame, model: StarModel) -> DataFrame:
    """Count ``facts`` per ``table_name`` and ``member_key`` in a single scan.

    A fact that references the same member through several roles is counted once.
    """
    keys = (
        F.struct(
            F.lit(link.dimension.table).alias("table_name"),
            F.col(link.foreign_key).alias("member_key"),
        )
        for link in model.links
    )
    references = facts.select(F.inline(F.array_distinct(F.array(*keys))))
    return references.groupBy("table_name", "member_key").agg(
        F.count("*").alias("facts")
    )


def _get_referenced_keys(
    references: DataFrame, dimension: Dimension | Calendar
) -> DataFrame:
    return references.where(F.col("table_name") == dimension.table).select(
        F.col("member_key").alias(dimension.key)
    )
