"""Build dimensions from a flat source: extract distinct members, then assign dense surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import CALENDAR_PARTS, parse_date, require_date
from starloom.operators.dedup import keep_first, keep_last
from starloom.operators.ordering import add_row_numbers
from starloom.operators.sizing import row_count_fits_broadcast
from starloom.plans.model import Calendar, Dimension, Link, StarModel
from starloom.sources.scratch import materialize_observed

# The position of a member's first source row, which determines its surrogate key.
FIRST_SEEN = "_first_seen"
# Additional columns of an SCD Type 2 dimension.
VERSION_COLUMNS = ("valid_from", "valid_to", "is_current")
# Placeholders for the unknown member's string and date columns. Numeric columns use 0.
UNKNOWN = "(unknown)"
UNKNOWN_DAY = date(9999, 12, 31)


def natural_key_exprs(
    source: DataFrame, link: Link, strict_dates: bool = True
) -> dict[str, Column]:
    """Return the source expression for each natural key column of the linked dimension.

    Dimension builds and lookups share these expressions, so their keys are consistent. Unparseable date strings fail
    the job, or become null if ``strict_dates`` is false.
    """
    dimension = link.dimension
    if isinstance(dimension, Dimension):
        return {
            column: _source_column_expr(dimension, column)
            for column in dimension.natural_key
        }
    if source.select(link.role).dtypes[0][1] != "string":
        return {dimension.day: F.col(link.role).cast("date")}
    date_parser = require_date if strict_dates else parse_date
    return {dimension.day: date_parser(link.role, dimension.text_style)}


def _source_column_expr(dimension: Dimension, column: str) -> Column:
    value = F.col(dimension.sources[column])
    if column in dimension.placeholders:
        return F.coalesce(value.cast("string"), F.lit(dimension.placeholders[column]))
    return value


def select_member_rows(
    source: DataFrame, dimension: Dimension, position_col: str
) -> DataFrame:
    """Project every source row onto the dimension's columns, with its position as `FIRST_SEEN`."""
    exprs = (_source_column_expr(dimension, column) for column in dimension.sources)
    return source.select(*exprs, position_col).toDF(*dimension.sources, FIRST_SEEN)


def find_members(
    source: DataFrame,
    model: StarModel,
    dimension: Dimension | Calendar,
    strict_dates: bool = True,
) -> DataFrame:
    """Return the dimension's distinct members, without surrogate keys.

    A null natural key counts as a member, except in a calendar. Calendar timestamps are truncated to dates before
    deduplication.
    """
    if isinstance(dimension, Dimension):
        # Drop duplicates with a hash aggregation first, so only distinct rows are sorted to pick one per natural key.
        distinct_rows = keep_first(
            select_member_rows(source, dimension, model.position),
            list(dimension.sources),
            [FIRST_SEEN],
        )
        return _deduplicate_members(distinct_rows, dimension)
    date_exprs = (
        natural_key_exprs(source, link, strict_dates)[dimension.day]
        for link in model.links_to(dimension)
    )
    return (
        source.select(F.explode(F.array(*date_exprs)).alias(dimension.day))
        .dropna()
        .distinct()
    )


def _deduplicate_members(distinct_rows: DataFrame, dimension: Dimension) -> DataFrame:
    return (
        keep_first(distinct_rows, dimension.natural_columns, [FIRST_SEEN])
        if dimension.attributes
        else distinct_rows
    )


def find_latest_members(
    source: DataFrame, dimension: Dimension, position_col: str
) -> DataFrame:
    """Return members as `find_members` does, but take each member's attributes from its last source row."""
    distinct_rows = (
        select_member_rows(source, dimension, position_col)
        .groupBy(*dimension.sources)
        .agg(F.min(FIRST_SEEN).alias("_first"), F.max(FIRST_SEEN).alias("_last"))
    )
    latest = keep_last(
        distinct_rows,
        dimension.natural_columns,
        ["_last"],
        **{FIRST_SEEN: F.min("_first")},
    )
    return latest.drop("_first", "_last")


def assign_surrogate_keys(
    members: DataFrame,
    dimension: Dimension | Calendar,
    first_key: int = 1,
    most_members: int | None = None,
) -> DataFrame:
    """Assign consecutive surrogate keys, ordered by date for a calendar and by first appearance otherwise."""
    order_col = FIRST_SEEN if isinstance(dimension, Dimension) else dimension.day
    keyed = add_row_numbers(
        members, [order_col], dimension.key, first_key, most_members
    )
    return (
        keyed
        if isinstance(dimension, Dimension)
        else add_calendar_attributes(keyed, dimension)
    ).select(*dimension.columns)


def add_calendar_attributes(dates: DataFrame, calendar: Calendar) -> DataFrame:
    """Add the calendar's attributes, derived from its date column."""
    return dates.withColumns(
        {
            name: CALENDAR_PARTS[part](calendar.day)
            for name, part in calendar.attributes.items()
        }
    )


def build_dimension(
    source: DataFrame, model: StarModel, dimension: Dimension | Calendar
) -> DataFrame:
    """Build the full dimension with keys 1..N. Keys are only valid for this source, so refresh the fact table too."""
    return assign_surrogate_keys(find_members(source, model, dimension), dimension)


class SourceSummary:
    """A single-scan aggregate of a source, used to build several dimensions.

    Holds each dimension's distinct rows with their first position, and each date column's distinct values. ``rows`` is
    the source row count.
    """

    def __init__(
        self,
        source: DataFrame,
        model: StarModel,
        dimensions: Sequence[Dimension | Calendar],
    ):
        self._model = model
        self._types = {name.lower(): dtype for name, dtype in source.dtypes}
        self._sets = list(
            dict.fromkeys(
                names for dimension in dimensions for names in self._sets_of(dimension)
            )
        )
        layouts = [self._slots(names) for names in self._sets]
        slots = sorted(set().union(*layouts))
        stack_args = ", ".join(
            ", ".join(
                [
                    str(set_id),
                    *(
                        f"`{layout[slot]}`" if slot in layout else "NULL"
                        for slot in slots
                    ),
                ]
            )
            for set_id, layout in enumerate(layouts)
        )
        summary = (
            source.select(
                F.col(model.position), F.expr(f"stack({len(layouts)}, {stack_args})")
            )
            .toDF(FIRST_SEEN, "_set", *slots)
            .groupBy("_set", *slots)
            .agg(F.min(FIRST_SEEN).alias(FIRST_SEEN), F.count("*").alias("_rows"))
        )
        counts = (
            F.expr(f"count_if(_set = {set_id})") for set_id in range(len(layouts))
        )
        self._summary, (total, *self._sizes) = materialize_observed(
            summary, F.sum("_rows"), *counts
        )
        self.rows: int = (total or 0) // len(layouts)
        if row_count_fits_broadcast(source.sparkSession, sum(self._sizes)):
            # With a single partition, members can be deduplicated without a shuffle.
            self._summary = self._summary.coalesce(1)

    def build(self, dimension: Dimension | Calendar) -> DataFrame:
        """Build a dimension from the summary. The result matches `build_dimension`."""
        grouping_sets = self._sets_of(dimension)
        set_ids = list(map(self._sets.index, grouping_sets))
        columns = (
            F.col(slot).alias(name)
            for names in grouping_sets
            for slot, name in self._slots(names).items()
        )
        df = self._summary.where(F.col("_set").isin(set_ids)).select(
            FIRST_SEEN, *columns
        )
        if isinstance(dimension, Calendar):
            members = find_members(df, self._model, dimension)
        else:
            members = _deduplicate_members(
                select_member_rows(df, dimension, FIRST_SEEN), dimension
            )
        return assign_surrogate_keys(
            members,
            dimension,
            most_members=sum(self._sizes[set_id] for set_id in set_ids),
        )

    def _sets_of(self, dimension: Dimension | Calendar) -> list[tuple[str, ...]]:
        names = self._model.source_columns(dimension.table)
        return list(zip(names)) if isinstance(dimension, Calendar) else [tuple(names)]

    def _slots(self, names: Sequence[str]) -> dict[str, str]:
        """Map summary columns to source columns. Grouping sets share summary columns by type to keep rows narrow."""
        type_ids = [
            list(self._types.values()).index(self._types[name.lower()])
            for name in names
        ]
        return {
            f"_{type_id}_{type_ids[:i].count(type_id)}": names[i]
            for i, type_id in enumerate(type_ids)
        }


def next_surrogate_key(dim_df: DataFrame, dimension: Dimension | Calendar) -> int:
    """Return the key after the highest stored one. Gaps are never reused, since old facts may still reference them."""
    max_key = dim_df.agg(F.max(dimension.key)).first()[0]
    return 1 if max_key is None else max_key + 1


def is_versioned(dim_df: DataFrame) -> bool:
    """Return whether a stored dimension is SCD Type 2, with one row per version of a member."""
    return set(VERSION_COLUMNS) <= set(dim_df.columns)


def as_open_versions(members: DataFrame, valid_from: date | None = None) -> DataFrame:
    """Add `VERSION_COLUMNS` that mark the rows as current. Without ``valid_from``, the start date is unbounded."""
    start_date = F.lit(valid_from).cast("date")
    end_date = F.lit(None).cast("date")
    return members.withColumns(
        {"valid_from": start_date, "valid_to": end_date, "is_current": F.lit(True)}
    )


def align_to_stored_dimension(dim_df: DataFrame, members: DataFrame) -> DataFrame:
    """Align new members to a stored dimension's schema, marking them as current versions if it is SCD Type 2."""
    return as_open_versions(members) if is_versioned(dim_df) else members


def current_members(dim_df: DataFrame) -> DataFrame:
    """Return the members that new facts may reference: current versions for SCD Type 2, otherwise all rows."""
    return dim_df.where("is_current") if is_versioned(dim_df) else dim_df


def unknown_member(
    dim_df: DataFrame, dimension: Dimension | Calendar
) -> dict[str, Column]:
    """Return the column values, except the surrogate key, of the placeholder member used for unmatched facts."""
    placeholders = {"string": UNKNOWN, "date": UNKNOWN_DAY}
    dtypes = dim_df.select(*dimension.columns[1:]).dtypes
    return {
        name: F.lit(placeholders.get(dtype, "0")).try_cast(dtype)
        for name, dtype in dtypes
    }


def is_unknown_member(dim_df: DataFrame, dimension: Dimension | Calendar) -> Column:
    """Return a predicate that matches the dimension's `unknown_member`."""
    return reduce(
        and_,
        (
            F.equal_null(name, value)
            for name, value in unknown_member(dim_df, dimension).items()
        ),
    )


def exclude_unknown_member(
    dim_df: DataFrame, dimension: Dimension | Calendar
) -> DataFrame:
    """Filter out the dimension's `unknown_member`."""
    return dim_df.where(~is_unknown_member(dim_df, dimension))
