"""Skew-tolerant left joins against lookup tables.

Lookup tables are never forced to broadcast: Spark broadcasts those within the session's threshold, which avoids
shuffling the input. Larger tables need a shuffle, which would send all rows with the same key to one task. For those
lookups, hot keys are detected by sampling; their rows are salted across many tasks and only the few matching lookup
rows are replicated. Sampling affects partitioning only, never the join result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.hashing import key_hash
from starloom.operators.sizing import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)

_SAMPLE_BYTES = 32 * 2**20
_MIN_SAMPLE_FRACTION = 0.001
_MIN_HOT_SAMPLE_ROWS = 20
# Salt buckets are hash partitioned, so each is sized to a fraction of a partition to tolerate a few collisions.
_SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class Lookup:
    """Specification of a lookup join against ``table``.

    ``on`` maps the table's join keys to input columns or expressions, and ``take`` maps output names to the table's
    columns or expressions. A plain list maps each name to the column of the same name. ``match_nulls`` enables
    null-safe key comparison. ``counted_bytes`` is the in-memory size of a table that compresses so well that Spark's
    file-based estimate would be far too low.
    """

    table: DataFrame
    on: Mapping[str, Column | str] | Sequence[str]
    take: Mapping[str, Column | str] | Sequence[str]
    match_nulls: bool = False
    counted_bytes: int = 0


def join_lookups(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left join each lookup's columns onto ``df``, replacing columns of the same name.

    Unmatched rows are kept with null lookup values. Duplicate keys in a lookup table produce one row per match.
    """
    joins = [_LookupJoin(f"_lookup{i}", lookup) for i, lookup in enumerate(lookups)]
    joined_df = df.withColumns(
        {name: value for join in joins for name, value in join.row_keys.items()}
    )
    # Each join replaces its keys with lookup values. Run those that add the most columns last to reduce shuffle size.
    shuffle_joins = sorted(
        (join for join in joins if not join.is_broadcast),
        key=lambda join: join.widening,
    )
    hot_keys = _find_hot_keys(joined_df, shuffle_joins) if shuffle_joins else []
    if any(hot_keys):
        # Salt by input partition ID: unlike a random number it is stable across task retries, and unlike a row hash
        # it also separates identical rows.
        joined_df = joined_df.withColumn("_origin", F.spark_partition_id())
    for join in joins:
        if join.is_broadcast and join.widening <= 0:
            joined_df = join.plain(joined_df)
    for join, salt_counts in zip(shuffle_joins, hot_keys):
        joined_df = (
            join.salted(joined_df, salt_counts)
            if salt_counts
            else join.plain(joined_df)
        )
    for join in joins:
        if join.is_broadcast and join.widening > 0:
            joined_df = join.plain(joined_df)
    output_cols = {
        name: F.col(alias) for join in joins for name, alias in join.outputs.items()
    }
    temp_cols = [
        name for join in joins for name in (*join.row_keys, *join.table.columns)
    ]
    return joined_df.withColumns(output_cols).drop("_origin", *temp_cols)


class _LookupJoin:
    """A single lookup join, using internal column aliases to avoid name collisions between the two sides."""

    def __init__(self, prefix: str, lookup: Lookup):
        key_cols = _as_columns(lookup.on)
        value_cols = _as_columns(lookup.take)
        self.row_keys = {
            f"{prefix}_wanted{i}": value for i, value in enumerate(key_cols.values())
        }
        self.table_keys = [f"{prefix}_key{i}" for i in range(len(key_cols))]
        self.outputs = {name: f"{prefix}_value{i}" for i, name in enumerate(value_cols)}
        self.widening = len(value_cols) - len(key_cols)
        self.table = lookup.table.select(*key_cols, *value_cols.values()).toDF(
            *self.table_keys, *self.outputs.values()
        )
        self.is_broadcast = fits_broadcast(self.table)
        if self.is_broadcast and lookup.counted_bytes > get_broadcast_threshold(
            self.table.sparkSession
        ):
            self.is_broadcast, self.table = False, self.table.hint("merge")
        equality_op = " <=> " if lookup.match_nulls else " = "
        self._condition = F.expr(
            " AND ".join(map(equality_op.join, zip(self.row_keys, self.table_keys)))
        )

    def row_hash(self) -> Column:
        """Hash the input's join key, cast to the lookup table's types so that both sides hash consistently."""
        return key_hash(
            *(
                F.col(name).try_cast(field.dataType)
                for name, field in zip(self.row_keys, self.table.schema)
            )
        )

    def plain(self, df: DataFrame) -> DataFrame:
        """Left join on the key without salting."""
        return df.join(self.table, self._condition, "left")

    def salted(self, df: DataFrame, salt_counts: Mapping[int, int]) -> DataFrame:
        """Left join on key and salt. For hot keys, each input row gets one salt and lookup rows are replicated per salt."""
        # Safe to broadcast: at most two rows per shuffle partition, regardless of data size.
        hot_keys_df = F.broadcast(
            df.sparkSession.createDataFrame(
                pa.table({"_hash": [*salt_counts], "_salts": [*salt_counts.values()]})
            )
        )

        def add_salt_counts(side_df: DataFrame, hash_col: Column) -> DataFrame:
            return (
                side_df.withColumn("_hash", hash_col)
                .join(hot_keys_df, "_hash", "left")
                .drop("_hash")
                .fillna(1, ["_salts"])
            )

        salted_df = add_salt_counts(df, self.row_hash()).withColumn(
            "_salt", F.col("_origin") % F.col("_salts")
        )
        exploded_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        replicated_df = add_salt_counts(
            self.table, key_hash(*self.table_keys)
        ).withColumn("_copy", exploded_salts)
        salt_condition = F.col("_salt") == F.col("_copy")
        joined_df = salted_df.join(
            replicated_df.hint("merge"), self._condition & salt_condition, "left"
        )
        return joined_df.drop("_salts", "_salt", "_copy")


def _as_columns(
    columns: Mapping[str, Column | str] | Sequence[str],
) -> dict[str, Column]:
    pairs = columns.items() if isinstance(columns, Mapping) else zip(columns, columns)
    return {
        name: F.col(value) if isinstance(value, str) else value for name, value in pairs
    }


def _find_hot_keys(df: DataFrame, joins: Sequence[_LookupJoin]) -> list[dict[int, int]]:
    """For each join, map key hash to salt count for keys that would fill more than half a shuffle partition.

    A single sampling pass covers all joins. There can be at most two such keys per partition.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    keys_df = df.select(*(name for join in joins for name in join.row_keys))
    fraction = min(
        1.0,
        max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / max(estimate_size_bytes(keys_df), 1)),
    )
    # Add a constant key to every sampled row so that the maximum count equals the sample size.
    hashes = F.array(*(join.row_hash() for join in joins), F.lit(0).cast("long"))
    sample_df = keys_df.sample(fraction, seed=1).select(
        F.posexplode(hashes).alias("join_no", "hash")
    )
    counts_df = (
        sample_df.groupBy("join_no", "hash")
        .count()
        .where(F.col("count") >= _MIN_HOT_SAMPLE_ROWS)
    )
    partitions_filled = (
        F.col("count") * num_partitions / counts_df.agg(F.max("count")).scalar()
    )
    hot_keys = (
        counts_df.select("join_no", "hash", partitions_filled.alias("filled"))
        .where("filled > 0.5")
        .collect()
    )
    return [
        {
            key.hash: math.ceil(_SALTS_PER_PARTITION * key.filled)
            for key in hot_keys
            if key.join_no == join_no
        }
        for join_no in range(len(joins))
    ]


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in ``other_df``, using null-safe equality. Intended for a ``df`` with unique keys."""
    return _filter_by_keys(df, keys, other_df.select(*keys).distinct(), "left_anti")


def prefilter_lookup_table(
    lookup_df: DataFrame, on: Mapping[str, Column | str] | Sequence[str], df: DataFrame
) -> DataFrame:
    """Return at least the rows of ``lookup_df`` that match ``df`` (null-safe), with ``on`` as in `Lookup`.

    If all of ``df`` fits the broadcast threshold, unmatched lookup rows are dropped during the scan. This avoids
    shuffling a large dimension to find the few rows that a small batch needs.
    """
    if fits_broadcast(lookup_df) or not fits_broadcast(df):
        return lookup_df
    return _filter_by_keys(
        lookup_df, list(on), df.select(*_as_columns(on).values()), "left_semi"
    )


def _filter_by_keys(
    df: DataFrame, keys: Sequence[str], keys_df: DataFrame, how: str
) -> DataFrame:
    keys_df = keys_df.toDF(*(f"_other{i}" for i in range(len(keys))))
    return df.join(
        keys_df,
        [F.equal_null(key, other_key) for key, other_key in zip(keys, keys_df.columns)],
        how,
    )
