"""Jobs that operate on a whole stored star schema: incremental loads, key repairs and sampling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import map_concurrently
from starloom.functions.hashing import stable_fraction
from starloom.maintenance.dimensions import first_free_key, stage_new_members
from starloom.operators.lookup import Lookup, join_lookups
from starloom.plans.dimensions import (
    build_dimension,
    current_members,
    align_to_stored_dimension,
    is_unknown_member,
    unknown_member,
)
from starloom.plans.facts import (
    build_fact,
    keys_by_natural_key,
    get_referenced_keys,
    join_dimension_attributes,
)
from starloom.plans.model import Calendar, Dimension, Link, StarModel, Tables
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.warehouse import Warehouse

KEY_MAP = "key_map"


def load_increment(
    warehouse: Warehouse, source: DataFrame, model: StarModel
) -> DataFrame:
    """Append unloaded source rows and their new dimension members, and return the new facts with their position.

    Rows are deduplicated on ``model.position``; rows that share a position must be identical. Members, facts and
    ``model.ledger`` are committed atomically, so reruns and restarts are idempotent. A full load of the fact table
    clears the ledger, so afterwards pass only rows that were not in that load's export. A duplicate natural key
    resolves to its lowest surrogate key, and an unparseable date to a null key.
    """
    with warehouse.change() as change:
        new_rows = source.select(
            model.position, *model.source_columns()
        ).dropDuplicates([model.position])
        if (loaded := change.get(model.ledger)) is not None:
            new_rows = new_rows.join(loaded, model.position, "left_anti")
        new_rows = materialize(new_rows)
        map_concurrently(
            warehouse.spark,
            lambda dimension: stage_new_members(
                change, new_rows, model, dimension, strict_dates=False
            ),
            model.dimensions,
        )
        facts = materialize(
            build_fact(
                new_rows,
                model,
                change,
                on_repeated_key="lowest",
                strict_dates=False,
                keep=[model.position],
            )
        )
        change.append(model.fact, facts.select(*model.fact_columns))
        change.append(model.ledger, facts.select(model.position))
    return facts


def merge_duplicate_members(
    star: Tables, model: StarModel, warehouse: Warehouse
) -> None:
    """Deduplicate dimension members by natural key, keeping the lowest surrogate key, and publish the star.

    Facts are remapped to the surviving members, and `KEY_MAP` records every removed key. Null and orphan foreign keys
    are left unchanged, as are the expired versions in a dimension that tracks history.
    """

    def map_duplicate_keys(dimension: Dimension | Calendar) -> DataFrame:
        stored = current_members(star[dimension.table])
        duplicates = keys_by_natural_key(stored, dimension).where("matches > 1")
        return _build_key_map(stored, duplicates, dimension).where("old_key != new_key")

    with warehouse.change() as change:
        change.replace(
            KEY_MAP, reduce(DataFrame.union, map(map_duplicate_keys, model.dimensions))
        )
        key_map = change[KEY_MAP]
        deduplicated = {
            dimension.table: star[dimension.table].join(
                _filter_key_map(key_map, dimension),
                F.col(dimension.key) == F.col("old_key"),
                "left_anti",
            )
            for dimension in model.dimensions
        }
        change.replace_all(
            deduplicated
            | _remap_fact_tables(star, model, model.links, key_map, keep_unmapped=True)
        )


def repair_orphan_keys(star: Tables, model: StarModel, warehouse: Warehouse) -> None:
    """Remap null and orphan foreign keys to an `unknown_member` in each dimension, and publish the star.

    This stops reporting tools that use inner joins from dropping facts. The unknown member gets the next free key,
    unless an earlier run added it. ``model.adopted`` logs every repaired fact with its original keys, so
    `restore_orphan_keys` can undo the repair and a rerun can relink facts to late-arriving dimension members.
    """
    tables, repaired_keys = {}, {}
    for dimension in model.dimensions:
        tables[dimension.table], unknown_key = _with_unknown_member(
            star[dimension.table], dimension, warehouse
        )
        for link in model.links_to(dimension):
            repaired_keys[link.foreign_key] = F.coalesce(
                link.foreign_key, F.lit(unknown_key)
            )
    old_keys = {_old_key_name(name): F.col(name) for name in repaired_keys}
    is_changed = reduce(
        or_, (~F.equal_null(name, _old_key_name(name)) for name in repaired_keys)
    )
    # Looking up each foreign key in its dimension turns orphan keys into nulls.
    key_lookups = {
        link.role: {link.foreign_key: link.dimension.key} for link in model.links
    }
    with scratch_scope(warehouse.spark):
        validated = join_dimension_attributes(
            _get_original_facts(star, model).withColumns(old_keys),
            model,
            star,
            **key_lookups,
        )
        facts = materialize(validated.withColumns(repaired_keys))
        warehouse.replace(
            {
                **tables,
                model.fact: facts.drop(*old_keys),
                model.adopted: facts.where(is_changed),
            }
        )


def restore_orphan_keys(star: Tables, model: StarModel, warehouse: Warehouse) -> None:
    """Publish the facts with their keys from before `repair_orphan_keys`. The unknown members remain, unreferenced."""
    warehouse.replace(
        {
            model.fact: _get_original_facts(star, model),
            model.adopted: star[model.adopted].limit(0),
        }
    )


def _old_key_name(foreign_key: str) -> str:
    return f"old_{foreign_key}"


def _get_original_facts(star: Tables, model: StarModel) -> DataFrame:
    facts = star[model.fact]
    repair_log = star.get(model.adopted)
    if repair_log is None:
        return facts
    originals = repair_log.withColumns(
        {
            link.foreign_key: F.col(_old_key_name(link.foreign_key))
            for link in model.links
        }
    )
    return facts.exceptAll(repair_log.select(*facts.columns)).union(
        originals.select(*facts.columns)
    )


def _with_unknown_member(
    stored: DataFrame, dimension: Dimension | Calendar, warehouse: Warehouse
) -> tuple[DataFrame, int]:
    """Add the unknown member if it is missing, and return the dimension and that member's key."""
    key = (
        stored.where(is_unknown_member(stored, dimension))
        .agg(F.min(dimension.key))
        .first()[0]
    )
    if key is not None:
        return stored, key
    key = first_free_key(stored, dimension, warehouse.snapshot())
    values = unknown_member(stored, dimension) | {dimension.key: F.lit(key)}
    member = stored.sparkSession.range(1).drop("id").withColumns(values)
    return stored.unionByName(align_to_stored_dimension(stored, member)), key


def rekey_dimensions(
    star: Tables,
    source: DataFrame,
    model: StarModel,
    dimensions: Sequence[Dimension | Calendar],
    warehouse: Warehouse,
) -> None:
    """Rebuild and publish ``dimensions``, remapping the stored facts to the new surrogate keys through `KEY_MAP`.

    A fact whose member is unknown or no longer in the source is kept with a null key.
    """
    rebuilt = map_concurrently(
        warehouse.spark,
        lambda dimension: build_dimension(source, model, dimension),
        dimensions,
    )
    new_tables = {dimension.table: df for dimension, df in zip(dimensions, rebuilt)}
    key_maps = (
        _build_key_map(star[dimension.table], new_tables[dimension.table], dimension)
        for dimension in dimensions
    )
    links = [link for link in model.links if link.dimension in dimensions]
    with warehouse.change() as change:
        change.replace_all({**new_tables, KEY_MAP: reduce(DataFrame.union, key_maps)})
        change.replace_all(
            _remap_fact_tables(star, model, links, change[KEY_MAP], keep_unmapped=False)
        )


def _build_key_map(
    stored: DataFrame, targets: DataFrame, dimension: Dimension | Calendar
) -> DataFrame:
    matched = join_lookups(
        stored,
        Lookup(
            targets,
            dimension.natural_columns,
            {"new_key": dimension.key},
            match_nulls=True,
        ),
    )
    return matched.select(
        F.lit(dimension.table).alias("table_name"),
        F.col(dimension.key).alias("old_key"),
        "new_key",
    )


def _filter_key_map(key_map: DataFrame, dimension: Dimension | Calendar) -> DataFrame:
    return key_map.where(F.col("table_name") == dimension.table)


def _remap_fact_tables(
    star: Tables,
    model: StarModel,
    links: Sequence[Link],
    key_map: DataFrame,
    keep_unmapped: bool,
) -> dict[str, DataFrame]:
    """Remap foreign keys in both the fact table and its orphan repair log, which must stay in sync."""
    tables = {
        model.fact: _remap_foreign_keys(star[model.fact], links, key_map, keep_unmapped)
    }
    if (repair_log := star.get(model.adopted)) is not None:
        old_links = [
            replace(link, foreign_key=_old_key_name(link.foreign_key)) for link in links
        ]
        tables[model.adopted] = _remap_foreign_keys(
            repair_log, [*links, *old_links], key_map, keep_unmapped
        )
    return tables


def _remap_foreign_keys(
    facts: DataFrame, links: Sequence[Link], key_map: DataFrame, keep_unmapped: bool
) -> DataFrame:
    lookups, new_keys = [], {}
    for link in links:
        key = link.foreign_key
        mapped_key = f"_new_{link.foreign_key}"
        lookups.append(
            Lookup(
                _filter_key_map(key_map, link.dimension),
                {"old_key": key},
                {mapped_key: "new_key"},
            )
        )
        new_keys[key] = (
            F.coalesce(mapped_key, key) if keep_unmapped else F.col(mapped_key)
        )
    return join_lookups(facts, *lookups).withColumns(new_keys).select(*facts.columns)


def sample_star(
    star: Tables,
    model: StarModel,
    warehouse: Warehouse,
    unit: str,
    fraction: float,
    seed: int = 0,
) -> None:
    """Publish a sample of the facts with exactly the dimension members they reference.

    Facts with the same ``unit``, such as an order number, are sampled together. Selection depends only on the unit
    and the seed, so it is stable as the star grows.
    """
    with warehouse.change() as change:
        change.replace(
            model.fact, star[model.fact].where(stable_fraction(unit, seed) < fraction)
        )
        members = {}
        for dimension in model.dimensions:
            referenced_keys = get_referenced_keys(change[model.fact], model, dimension)
            members[dimension.table] = star[dimension.table].join(
                referenced_keys, dimension.key, "left_semi"
            )
        change.replace_all(members)
