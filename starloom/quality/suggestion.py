"""Infer a star schema for a flat source from its values alone; column names are never interpreted.

Spark profiles every column and every candidate column pair. All later decisions use only those summary statistics.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from starloom.concurrency import map_concurrently
from starloom.errors import ModelError
from starloom.functions.dates import DATE_STYLES, parse_date
from starloom.operators.dependencies import compute_dependency_strengths
from starloom.plans.model import Calendar, Dimension, Link, StarModel
from starloom.quality.profiling import profile_columns

# Text above this distinct-to-row ratio is a document number, kept on the fact table as a degenerate dimension.
_DOCUMENT_SHARE = 0.25
_MIN_DATE_SHARE = 0.9
# Threshold for a functional dependency, allowing for data errors. Anything weaker is only a correlation, such as a
# customer's usual location, and keeping one value per member would misclassify the other rows.
_MIN_DEPENDENCY_STRENGTH = 0.8

DependencyStrengths = dict[tuple[str, str], float]


@dataclass(frozen=True)
class Suggestion:
    """The suggested star schema role for a column.

    ``role`` is row_key, measure, date, document_number, natural_key, attribute or unused. ``length_spread`` is the
    maximum string length minus the minimum. ``rolls_up_to`` is the parent column in the hierarchy. ``confidence`` is
    the strength of that dependency or, for a date column, the fraction of non-null values that parse.
    """

    column_name: str
    role: str
    distinct_values: int
    null_share: float
    length_spread: int
    dimension_name: str | None = None
    rolls_up_to: str | None = None
    date_style: str | None = None
    confidence: float | None = None


def suggest_roles(df: DataFrame) -> list[Suggestion]:
    """Return one suggestion per column, in schema order."""
    data_types = {field.name: field.dataType for field in df.schema}
    numeric_cols = [
        name
        for name, data_type in data_types.items()
        if isinstance(data_type, NumericType)
    ]
    profile_df = profile_columns(
        df, [name for name in data_types if name not in numeric_cols], numeric_cols
    )
    row_count, profiles, date_matches = map_concurrently(
        df.sparkSession,
        lambda job: job(),
        [df.count, profile_df.collect, lambda: _detect_date_styles(df)],
    )
    suggestions = {
        profile.column_name: _infer_role_from_profile(
            profile,
            data_types[profile.column_name],
            row_count,
            date_matches.get(profile.column_name),
        )
        for profile in profiles
    }
    attributes = {
        name: suggestion
        for name, suggestion in suggestions.items()
        if suggestion.role == "attribute"
    }
    suggestions |= _group_into_dimensions(
        attributes, _measure_strengths(df, attributes)
    )
    return [suggestions[name] for name in data_types]


def suggestions_to_dataframe(
    spark: SparkSession, suggestions: list[Suggestion]
) -> DataFrame:
    """Convert suggestions to a DataFrame with one row per source column."""
    schema = (
        "column_name string, role string, distinct_values long, null_share double, length_spread long, "
        "dimension_name string, rolls_up_to string, date_style string, confidence double"
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([asdict(suggestion) for suggestion in suggestions]), schema
    )


def to_model(suggestions: list[Suggestion], fact_table: str = "fact") -> StarModel:
    """Convert suggestions to a star model that `refresh_star` can build."""

    def get_column_mapping(*roles: str, dimension: str | None = None) -> dict[str, str]:
        matching = (
            suggestion
            for suggestion in suggestions
            if suggestion.role in roles
            and dimension in (None, suggestion.dimension_name)
        )
        return {
            suggestion.column_name: suggestion.column_name for suggestion in matching
        }

    date_styles = {suggestion.date_style for suggestion in suggestions} - {None}
    if not get_column_mapping("row_key") or len(date_styles) > 1:
        raise ModelError(
            "A star needs a column that tells all rows apart, and one style for all date text"
        )
    calendar = Calendar(
        "dim_calendar",
        "date_key",
        "day",
        {"year": "year", "month": "month"},
        *date_styles,
    )
    links = [Link(name, f"{name}_key", calendar) for name in get_column_mapping("date")]
    for name in dict.fromkeys(
        suggestion.dimension_name
        for suggestion in suggestions
        if suggestion.role == "natural_key"
    ):
        mappings = get_column_mapping(
            "natural_key", dimension=name
        ), get_column_mapping("attribute", dimension=name)
        links.append(
            Link(
                name, f"{name}_key", Dimension(f"dim_{name}", f"{name}_key", *mappings)
            )
        )
    return StarModel(
        fact_table,
        next(iter(get_column_mapping("row_key"))),
        tuple(links),
        get_column_mapping("document_number", "measure"),
    )


def _infer_role_from_profile(
    profile: Row,
    data_type: DataType,
    row_count: int,
    date_match: tuple[str, int] | None,
) -> Suggestion:
    """Infer a column's role from its profile. Categorical columns are attributes until dependencies are measured."""
    non_null_count = row_count - profile.null_values
    length_spread = (profile.max_length or 0) - (profile.min_length or 0)
    null_share = profile.null_values / max(row_count, 1)
    suggestion = Suggestion(
        profile.column_name,
        "attribute",
        profile.distinct_values,
        null_share,
        length_spread,
    )
    style, parsed_count = date_match or (None, 0)
    if not non_null_count:
        return replace(suggestion, role="unused")
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return replace(
            suggestion, role="date", dimension_name="calendar", confidence=1.0
        )
    if parsed_count >= _MIN_DATE_SHARE * non_null_count:
        return replace(
            suggestion,
            role="date",
            dimension_name="calendar",
            date_style=style,
            confidence=parsed_count / non_null_count,
        )
    if profile.distinct_values == row_count and not isinstance(
        data_type, FractionalType
    ):
        return replace(suggestion, role="row_key")
    if isinstance(data_type, NumericType):
        return replace(suggestion, role="measure")
    if profile.distinct_values > _DOCUMENT_SHARE * row_count:
        return replace(suggestion, role="document_number")
    return suggestion


def _detect_date_styles(df: DataFrame) -> dict[str, tuple[str, int]]:
    """Return the best-matching date style and its parsed row count for each string column with date-like values."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    if not string_cols:
        return {}
    candidates = df.unpivot([], string_cols, "name", "text").where(
        F.col("text").rlike(r"\A\d+[-/]\d+[-/]\d+\z")
    )
    count_exprs = (
        F.sum(F.isnotnull(parse_date("text", style)).cast("int") * F.col("count"))
        for style in DATE_STYLES
    )
    count_rows = (
        candidates.groupBy("name", "text")
        .count()
        .groupBy("name")
        .agg(*count_exprs)
        .collect()
    )
    return {
        name: max(zip(DATE_STYLES, parsed_counts), key=lambda pair: pair[1])
        for name, *parsed_counts in count_rows
    }


def _measure_strengths(
    df: DataFrame, attributes: dict[str, Suggestion]
) -> DependencyStrengths:
    """Compute Goodman and Kruskal's lambda (proportional reduction in prediction error) for candidate column pairs.

    The first row of each key is excluded because it trivially matches itself.
    """
    pairs = [
        (key, dependent)
        for key, dependent in permutations(attributes, 2)
        if _could_determine(attributes[key], attributes[dependent])
    ]
    if not pairs:
        return {}
    # Hash non-string columns, since distinct values can have the same string representation.
    non_string_cols = (
        name
        for name in attributes
        if not isinstance(df.schema[name].dataType, StringType)
    )
    hashed_df = df.withColumns(
        {name: F.when(F.isnotnull(name), F.xxhash64(name)) for name in non_string_cols}
    )
    baseline_pairs = [("_nothing", name) for name in attributes]
    stats_df = compute_dependency_strengths(
        hashed_df.withColumn("_nothing", F.lit("")),
        pairs + baseline_pairs,
        null_is_value=False,
    )
    error_rates = {
        (row.key_column, row.dependent_column): (row.lines - row.agreeing_lines)
        / (row.lines - row.keys)
        for row in stats_df.where("lines > keys").collect()
    }
    return {
        (key, dependent): 1
        - error_rates[key, dependent] / error_rates["_nothing", dependent]
        for key, dependent in pairs
        if (key, dependent) in error_rates and error_rates["_nothing", dependent]
    }


def _could_determine(key: Suggestion, dependent: Suggestion) -> bool:
    """Check whether ``key`` has enough distinct values to determine ``dependent``.

    An exact dependency needs at least as many, but only half are required because misspellings inflate cardinality.
    """
    return 2 * key.distinct_values >= dependent.distinct_values


def _group_into_dimensions(
    attributes: dict[str, Suggestion], strengths: DependencyStrengths
) -> dict[str, Suggestion]:
    """Group dependent columns into dimensions, and put all remaining columns in one junk dimension."""
    group_by_column = {name: {name} for name in attributes}
    for (key, dependent), strength in strengths.items():
        if strength >= _MIN_DEPENDENCY_STRENGTH:
            merged = group_by_column[key] | group_by_column[dependent]
            group_by_column |= dict.fromkeys(merged, merged)
    related_groups = {
        tuple(sorted(group)) for group in group_by_column.values() if len(group) > 1
    }
    unrelated_cols = tuple(
        sorted(name for name, group in group_by_column.items() if len(group) == 1)
    )
    suggestions = {}
    for group in filter(None, [*related_groups, unrelated_cols]):
        natural_key = _choose_natural_key(group, attributes, strengths)
        dimension_name = max(
            natural_key, key=lambda name: attributes[name].distinct_values
        )
        for name in group:
            parent = _find_parent_column(name, group, attributes, strengths)
            suggestions[name] = replace(
                attributes[name],
                role="natural_key" if name in natural_key else "attribute",
                dimension_name=dimension_name,
                rolls_up_to=parent,
                confidence=strengths.get((name, parent)),
            )
    return suggestions


def _choose_natural_key(
    group: tuple[str, ...],
    attributes: dict[str, Suggestion],
    strengths: DependencyStrengths,
) -> tuple[str, ...]:
    """Choose the column that determines its whole group, falling back to a composite key of all its columns.

    An ID and its name often both qualify. The smaller length spread is preferred, since IDs have a fixed format.
    """
    min_strengths = {
        name: _min_dependency_strength(attributes[name], group, strengths)
        for name in group
    }
    candidates = [
        name for name in group if min_strengths[name] >= _MIN_DEPENDENCY_STRENGTH
    ]
    return (
        (
            min(
                candidates,
                key=lambda name: (attributes[name].length_spread, -min_strengths[name]),
            ),
        )
        if candidates
        else group
    )


def _min_dependency_strength(
    key: Suggestion, group: tuple[str, ...], strengths: DependencyStrengths
) -> float:
    """Return the lowest dependency strength from ``key`` to the rest of its group, counting null keys as mismatches."""
    key_strengths = (
        strengths.get((key.column_name, name), 0)
        for name in group
        if name != key.column_name
    )
    return max(min(key_strengths, default=1), 0) * (1 - key.null_share)


def _find_parent_column(
    column: str,
    group: tuple[str, ...],
    attributes: dict[str, Suggestion],
    strengths: DependencyStrengths,
) -> str | None:
    """Return the highest-cardinality column that ``column`` rolls up to, excluding one-to-one relationships."""
    candidates = (
        candidate
        for candidate in group
        if strengths.get((column, candidate), 0) >= _MIN_DEPENDENCY_STRENGTH
        and strengths.get((candidate, column), 0) < _MIN_DEPENDENCY_STRENGTH
        and attributes[candidate].distinct_values < attributes[column].distinct_values
    )
    return max(
        candidates,
        key=lambda candidate: attributes[candidate].distinct_values,
        default=None,
    )
