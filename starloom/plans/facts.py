"""Convert between flat rows and facts: resolve natural keys to surrogate keys, and join dimension attributes back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.errors import SourceError
from starloom.operators.lookup import Lookup, join_lookups, prefilter_lookup_table
from starloom.plans.dimensions import (
    current_members,
    exclude_unknown_member,
    natural_key_exprs,
)
from starloom.plans.model import Calendar, Dimension, StarModel, Tables

OnRepeatedKey = Literal["multiply", "lowest", "fail"]


def keys_by_natural_key(
    dim_df: DataFrame, dimension: Dimension | Calendar
) -> DataFrame:
    """Return the lowest surrogate key and the row count (``matches``) for each natural key of the current members."""
    grouped = current_members(dim_df).groupBy(*dimension.natural_columns)
    return grouped.agg(
        F.min(dimension.key).alias(dimension.key), F.count("*").alias("matches")
    )


def get_referenced_keys(
    facts: DataFrame, model: StarModel, dimension: Dimension | Calendar
) -> DataFrame:
    """Return the distinct surrogate keys of a dimension that facts reference in any role."""
    foreign_keys = F.array(*(link.foreign_key for link in model.links_to(dimension)))
    return facts.select(F.explode(foreign_keys).alias(dimension.key)).distinct()


def build_fact(
    source: DataFrame,
    model: StarModel,
    dimensions: Tables,
    *,
    on_repeated_key: OnRepeatedKey = "multiply",
    strict_dates: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build fact rows from ``source``, with the pass-through columns in ``keep`` first.

    Non-calendar lookups are null-safe, and unmatched rows get a null key. If a dimension has duplicate natural keys,
    ``on_repeated_key`` determines whether to emit one row per match, use the lowest surrogate key, or fail the job.
    """
    if on_repeated_key == "fail":
        for dimension in model.dimensions:
            _require_unique_members(dimensions[dimension.table], dimension)
    df, lookups, key_exprs = source, [], []
    for i, link in enumerate(model.links):
        dimension = link.dimension
        on = natural_key_exprs(source, link, strict_dates)
        members = prefilter_lookup_table(
            current_members(dimensions[dimension.table]).select(dimension.key, *on),
            on,
            source,
        )
        if on_repeated_key == "lowest":
            members = keys_by_natural_key(members, dimension)
        key_col, date_col = f"_key{i}", f"_day{i}"
        if isinstance(dimension, Dimension):
            lookups.append(
                Lookup(members, on, {key_col: dimension.key}, match_nulls=True)
            )
            key_exprs.append(F.col(key_col))
        else:
            # Spark eliminates a join with an empty calendar. Make the key depend on the date so it is still validated.
            df = df.withColumn(date_col, on[dimension.day])
            lookups.append(
                Lookup(members, {dimension.day: date_col}, {key_col: dimension.key})
            )
            key_exprs.append(F.when(F.isnotnull(date_col), F.col(key_col)))
    return (
        join_lookups(df, *lookups)
        .select(*keep, *key_exprs, *model.carried.values())
        .toDF(*keep, *model.fact_columns)
    )


def _require_unique_members(dim_df: DataFrame, dimension: Dimension | Calendar) -> None:
    if duplicate := keys_by_natural_key(dim_df, dimension).where("matches > 1").first():
        natural_key = tuple(duplicate[name] for name in dimension.natural_columns)
        raise SourceError(
            f"{dimension.table} holds the natural key {natural_key} {duplicate.matches} times"
        )


def join_dimension_attributes(
    facts: DataFrame,
    model: StarModel,
    star: Tables,
    **columns_by_role: Mapping[str, str] | Sequence[str],
) -> DataFrame:
    """Add dimension columns to facts, for example ``product=["categoria"]`` or ``order_date={"day": "fecha"}``.

    Joins use surrogate keys, so no fact is dropped or duplicated. A null or unmatched key yields null attributes, as
    does the key of a calendar's unknown member, whose date is only a placeholder.
    """
    lookups = []
    for link in map(model.link, columns_by_role):
        members = star[link.dimension.table]
        if isinstance(link.dimension, Calendar):
            members = exclude_unknown_member(members, link.dimension)
        lookups.append(
            Lookup(
                members,
                {link.dimension.key: link.foreign_key},
                columns_by_role[link.role],
            )
        )
    return join_lookups(facts, *lookups)


def flatten_star(model: StarModel, star: Tables, columns: Sequence[str]) -> DataFrame:
    """Denormalize to one row per fact with the given source columns, converting placeholders back to nulls.

    Only dimensions that contain a requested column are joined.
    """
    columns_by_role, nullif_exprs = {}, {}
    for link in model.links:
        dimension = link.dimension
        sources = (
            {dimension.day: link.role}
            if isinstance(dimension, Calendar)
            else dimension.sources
        )
        requested = {
            source_col: column
            for column, source_col in sources.items()
            if source_col in columns
        }
        if requested:
            columns_by_role[link.role] = requested
        for source_col, column in requested.items():
            if isinstance(dimension, Dimension) and column in dimension.placeholders:
                nullif_exprs[source_col] = F.nullif(
                    source_col, F.lit(dimension.placeholders[column])
                )
    facts = star[model.fact].withColumnsRenamed(dict(model.carried))
    return (
        join_dimension_attributes(facts, model, star, **columns_by_role)
        .withColumns(nullif_exprs)
        .select(*columns)
    )
