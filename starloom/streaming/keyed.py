"""A merge-on-read table with one row per key, optimized for frequent small upserts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.sources.warehouse import StagedChange, Snapshot

# Compact once the ratio of base rows to delta rows drops to this value.
_COMPACTION_RATIO = 4


@dataclass(frozen=True)
class KeyedTable:
    """A base table ``name`` with delta rows appended to ``<name>_recent``.

    Rewriting a large table for every micro-batch would cost far more than the batch itself. The base table is rewritten
    only when the delta reaches a fixed fraction of its size, so the amortized cost per upserted row stays constant.
    ``merge`` reduces the rows of each key to one, and must be commutative, idempotent and associative.
    """

    name: str
    key: str
    merge: Callable[[DataFrame], DataFrame]

    @property
    def _recent(self) -> str:
        return f"{self.name}_recent"

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return one row per key. Only keys with delta rows are merged; the rest come directly from the base table."""
        base_df = snapshot[self.name]
        if not self._size(snapshot, self._recent):
            return base_df
        delta_df = snapshot[self._recent]
        merged_df = self.merge(
            base_df.join(delta_df, self.key, "left_semi").unionByName(delta_df)
        )
        return (
            base_df.join(delta_df, self.key, "left_anti")
            .unionByName(merged_df)
            .select(*base_df.columns)
        )

    def unmerged(self, snapshot: Snapshot) -> DataFrame | None:
        """Return all base and delta rows, possibly several per key, or None before the first upsert."""
        base_df = snapshot.get(self.name)
        return (
            base_df.unionByName(snapshot[self._recent])
            if self._size(snapshot, self._recent)
            else base_df
        )

    def upsert(self, change: StagedChange, df: DataFrame) -> None:
        """Stage an upsert of ``df``, evaluating it only once."""
        existing_df = self.unmerged(change)
        delta_count = self._size(change, self._recent)
        if delta_count * _COMPACTION_RATIO >= self._size(change, self.name):
            combined_df = df if existing_df is None else existing_df.unionByName(df)
            change.marks[f"{self.name} rows"] = change.replace(
                self.name, self.merge(combined_df)
            )
            change.marks[f"{self._recent} rows"] = 0
        else:
            write = change.append if delta_count else change.replace
            change.marks[f"{self._recent} rows"] = delta_count + write(
                self._recent, self.merge(df)
            )

    @staticmethod
    def _size(snapshot: Snapshot, table: str) -> int:
        return snapshot.mark(f"{table} rows", default=0)
