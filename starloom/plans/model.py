"""Star schema definitions: how source columns map to the dimension and fact tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.sql import DataFrame

from starloom.errors import ModelError
from starloom.functions.dates import CALENDAR_PARTS, DATE_STYLES


class Tables(Protocol):
    """Tables accessible by name, such as a dictionary of DataFrames or a warehouse snapshot."""

    def __getitem__(self, table: str, /) -> DataFrame: ...

    def get(self, table: str, /) -> DataFrame | None: ...


@dataclass(frozen=True)
class Dimension:
    """A dimension with one member per distinct natural key, whose attributes come from its first source row.

    ``natural_key`` and ``attributes`` map table columns to source columns. Without attributes, this is a junk
    dimension of the value combinations found in the source. ``placeholders`` maps table columns to the string that
    replaces nulls; those columns are stored as strings.
    """

    table: str
    key: str
    natural_key: Mapping[str, str]
    attributes: Mapping[str, str] = field(default_factory=dict)
    placeholders: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.natural_key:
            raise ModelError(f"{self.table} has no natural key")
        _require_unique(self.columns, f"columns of {self.table}")
        _require_known(
            self.placeholders, self.sources, f"placeholder columns of {self.table}"
        )

    @property
    def natural_columns(self) -> list[str]:
        """The table's natural key columns."""
        return list(self.natural_key)

    @property
    def columns(self) -> list[str]:
        """The table's columns in order."""
        return [self.key, *self.natural_key, *self.attributes]

    @property
    def sources(self) -> dict[str, str]:
        """The source column for each table column except the surrogate key."""
        return {**self.natural_key, **self.attributes}


@dataclass(frozen=True)
class Calendar:
    """A date dimension with one member per date that the source uses in any role, keyed in chronological order.

    ``attributes`` maps table columns to names in `CALENDAR_PARTS`. Source columns may be dates, timestamps, or
    strings in the ``text_style`` format.
    """

    table: str
    key: str
    day: str
    attributes: Mapping[str, str] = field(default_factory=dict)
    text_style: str = "y-m-d"

    def __post_init__(self) -> None:
        _require_unique(self.columns, f"columns of {self.table}")
        _require_known(self.attributes.values(), CALENDAR_PARTS, "calendar parts")
        _require_known([self.text_style], DATE_STYLES, "date styles")

    @property
    def natural_columns(self) -> list[str]:
        """The table's natural key columns."""
        return [self.day]

    @property
    def columns(self) -> list[str]:
        """The table's columns in order."""
        return [self.key, self.day, *self.attributes]


@dataclass(frozen=True)
class Link:
    """A foreign key from the fact table to a dimension. For a calendar, ``role`` names the source date column."""

    role: str
    foreign_key: str
    dimension: Dimension | Calendar

    @property
    def source_columns(self) -> list[str]:
        """The source columns used as join keys in the dimension lookup."""
        return (
            [self.role]
            if isinstance(self.dimension, Calendar)
            else list(self.dimension.natural_key.values())
        )


@dataclass(frozen=True)
class StarModel:
    """A star schema with one fact per source row: foreign keys, then the ``carried`` columns copied from the source.

    ``position`` is the source column that defines row order. It must be unique and non-null. ``numbers`` maps numeric
    source columns to the type they are parsed as from CSV, "long" or "double".
    """

    fact: str
    position: str
    links: tuple[Link, ...]
    carried: Mapping[str, str]
    numbers: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _require_unique(self.fact_columns, f"columns of {self.fact}")
        _require_unique(self.tables, "tables")
        _require_unique((link.role for link in self.links), "roles")
        _require_known(self.numbers, self.source_columns(), "number columns")
        _require_known(self.numbers.values(), ["long", "double"], "number types")

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> StarModel:
        """Create a model from a mapping, such as parsed JSON. Links reference their dimension by table name."""
        try:
            dimensions = [Dimension(**entry) for entry in config.get("dimensions", ())]
            calendars = [Calendar(**entry) for entry in config.get("calendars", ())]
            by_table = {
                dimension.table: dimension for dimension in (*dimensions, *calendars)
            }
            links = tuple(
                Link(**{**entry, "dimension": by_table[entry["dimension"]]})
                for entry in config["links"]
            )
            carried = config.get("carried", {})
            numeric_types = config.get("numbers", {})
            return cls(
                config["fact"], config["position"], links, carried, numeric_types
            )
        except (KeyError, TypeError) as error:
            raise ModelError(
                f"The model is incomplete or has an unknown entry: {error}"
            ) from error

    @property
    def dimensions(self) -> list[Dimension | Calendar]:
        """The distinct dimensions, in the order they are first linked."""
        linked = [link.dimension for link in self.links]
        return [
            dimension
            for i, dimension in enumerate(linked)
            if dimension not in linked[:i]
        ]

    @property
    def tables(self) -> list[str]:
        """The dimension table names, followed by the fact table name."""
        return [*(dimension.table for dimension in self.dimensions), self.fact]

    @property
    def fact_columns(self) -> list[str]:
        """The fact table's columns in order."""
        return [*(link.foreign_key for link in self.links), *self.carried]

    @property
    def ledger(self) -> str:
        """The table that incremental loads use to track source rows already loaded into the fact table."""
        return f"{self.fact}_loaded_rows"

    @property
    def adopted(self) -> str:
        """The table that stores the original foreign keys of facts reassigned to an unknown member."""
        return f"{self.fact}_adopted"

    def dimension(self, table: str) -> Dimension | Calendar:
        """Return the dimension stored in ``table``."""
        by_table = {dimension.table: dimension for dimension in self.dimensions}
        _require_known([table], by_table, "dimensions")
        return by_table[table]

    def link(self, role: str) -> Link:
        """Return the link with the given role."""
        by_role = {link.role: link for link in self.links}
        _require_known([role], by_role, "roles")
        return by_role[role]

    def links_to(self, dimension: Dimension | Calendar) -> list[Link]:
        """Return the links to a dimension. A role-playing dimension, often a calendar, has several."""
        return [link for link in self.links if link.dimension == dimension]

    def source_columns(self, *tables: str) -> list[str]:
        """Return the source columns required to build the given tables, or all tables by default."""
        required = []
        for table in tables or self.tables:
            if table == self.fact:
                required += [
                    *(name for link in self.links for name in link.source_columns),
                    *self.carried.values(),
                ]
            elif isinstance(dimension := self.dimension(table), Calendar):
                required += [link.role for link in self.links_to(dimension)]
            else:
                required += dimension.sources.values()
        return list(dict.fromkeys(required))


def _require_unique(names: Iterable[str], description: str) -> None:
    if duplicates := [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]:
        raise ModelError(f"Repeated {description}: {', '.join(duplicates)}")


def _require_known(
    names: Iterable[str], known: Iterable[str], description: str
) -> None:
    if unknown := sorted(set(names) - set(known)):
        raise ModelError(f"Unknown {description}: {', '.join(unknown)}")
