"""Measure functional dependency strength for many column pairs at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.sizing import get_shuffle_partitions, repartition_if_small

# These thresholds only control how the work is partitioned; they do not affect the results.
_FEW_KEYS = 1000
_LINES_PER_TASK = 500_000
_CHUNK_BYTES = 2**24
# Rows are serialized as pipe-delimited text. Escaping ensures no value contains a pipe or equals this sentinel.
_NULL_SENTINEL = b"\\0"
_TOTAL_COLUMNS = ("lines", "keys", "conflicting_keys", "agreeing_lines")


def count_value_pairs(
    rows: DataFrame, pairs: Sequence[tuple[str, str]], **extra_aggs: Column
) -> DataFrame:
    """Return ``(pair_no, key, value, lines)`` and ``extra_aggs`` for each value combination in each column pair.

    All key columns must have the same type, as must all value columns.
    """
    stack_args = ", ".join(
        f"{pair_no}, `{key}`, `{value}`" for pair_no, (key, value) in enumerate(pairs)
    )
    stacked_df = repartition_if_small(rows).selectExpr(
        "*", f"stack({len(pairs)}, {stack_args}) AS (_pair_no, _key, _value)"
    )
    grouped = stacked_df.groupBy(
        *(F.col(f"_{name}").alias(name) for name in ("pair_no", "key", "value"))
    )
    return grouped.agg(
        F.count("*").alias("lines"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def compute_dependency_strengths(
    rows: DataFrame, pairs: Sequence[tuple[str, str]], null_is_value: bool = True
) -> DataFrame:
    """Return one row of dependency statistics per ``(key_column, dependent_column)``, ignoring null keys.

    ``agreeing_lines`` counts rows with their key's most frequent dependent value; ``strength`` is their fraction.
    If ``null_is_value`` is false, null dependent values are also ignored. Values are compared exactly, as strings.
    """
    keys, dependents = zip(*pairs)
    stats_df = rows.agg(
        F.count("*"),
        *(F.approx_count_distinct(f"`{key}`", 0.2) for key in dict.fromkeys(keys)),
    )
    row_count, *cardinalities = stats_df.first()
    is_high_cardinality = {
        key: count > _FEW_KEYS for key, count in zip(dict.fromkeys(keys), cardinalities)
    }
    partial_dfs = []
    for shuffle_by_key in sorted(set(is_high_cardinality.values())):
        selected_pairs = {
            i: pair
            for i, pair in enumerate(pairs)
            if is_high_cardinality[pair[0]] == shuffle_by_key
        }
        partial_dfs.append(
            _compute_partial_counts(
                rows, row_count, selected_pairs, null_is_value, shuffle_by_key
            )
        )

    sum_exprs = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    per_value_df = (
        reduce(DataFrame.union, partial_dfs)
        .groupBy("pair_no", "key", "value")
        .agg(*sum_exprs)
    )
    per_key_df = per_value_df.groupBy("pair_no", "key").agg(
        *sum_exprs, F.max("lines").alias("most")
    )
    totals_df = per_key_df.selectExpr(
        "pair_no",
        "lines",
        "nvl(keys, 1) AS keys",
        "nvl(conflicting_keys, int(most < lines)) AS conflicting_keys",
        "nvl(agreeing_lines, most) AS agreeing_lines",
    )
    totals_df = totals_df.groupBy("pair_no").agg(*sum_exprs)
    pair_names = pa.table(
        {
            "pair_no": range(len(pairs)),
            "key_column": keys,
            "dependent_column": dependents,
        }
    )
    result_df = (
        rows.sparkSession.createDataFrame(pair_names)
        .join(totals_df, "pair_no", "left")
        .fillna(0)
        .drop("pair_no")
    )
    return result_df.withColumn("strength", F.try_divide("agreeing_lines", "lines"))


def _compute_partial_counts(
    rows: DataFrame,
    row_count: int,
    pairs: Mapping[int, tuple[str, str]],
    null_is_value: bool,
    shuffle_by_key: bool,
) -> DataFrame:
    """Return, per ``pair_no``, `_TOTAL_COLUMNS` for complete keys and counts by ``key`` and ``value`` for the rest.

    With ``shuffle_by_key``, each row is shuffled once per key column, regardless of the number of dependent columns,
    and sorted by key hash. Only the first and last key of a chunk can then be incomplete, as when a hot key spans many
    tasks. Otherwise rows are counted without a shuffle, which suits low-cardinality keys. The helpers are nested so
    that Spark serializes them by value for executors that do not have this package installed.
    """
    keys = list(dict.fromkeys(key for key, _ in pairs.values()))
    columns = list(dict.fromkeys(name for pair in pairs.values() for name in pair))
    fields = {
        "pair_no": pa.int64(),
        "key": pa.binary(),
        "value": pa.binary(),
    } | dict.fromkeys(_TOTAL_COLUMNS, pa.int64())

    def build_batch(size: int, **arrays: Sequence) -> pa.RecordBatch:
        return pa.record_batch(
            [arrays.get(name, pa.nulls(size)) for name in fields], pa.schema(fields)
        )

    def count_chunk(
        lines: pa.Array,
        may_span_chunks: np.ndarray,
        active_pairs: Mapping[int, tuple[str, str]],
    ) -> Iterator[pa.RecordBatch]:
        cells = pc.split_pattern(lines, "|").flatten()
        encoded_columns = {}
        for name in {name for pair in active_pairs.values() for name in pair}:
            column = cells.take(
                np.arange(columns.index(name), len(cells), len(columns))
            ).dictionary_encode()
            codes = column.indices.to_numpy().astype(np.int64)
            encoded_columns[name] = (
                codes,
                column.dictionary,
                codes != column.dictionary.index(_NULL_SENTINEL).as_py(),
            )
        for pair_no, pair in active_pairs.items():
            (key_codes, key_dictionary, has_key), (
                value_codes,
                value_dictionary,
                has_value,
            ) = map(encoded_columns.get, pair)
            packed_codes = (key_codes << 32 | value_codes)[
                has_key & (has_value | null_is_value)
            ]
            packed_codes, counts = np.unique(packed_codes, return_counts=True)
            key = packed_codes >> 32
            value = packed_codes & (2**32 - 1)
            partial_key_mask = np.zeros(len(key_dictionary), bool)
            partial_key_mask[key_codes[may_span_chunks]] = True
            is_partial = partial_key_mask[key]
            if size := int(is_partial.sum()):
                decoded = {
                    "key": key_dictionary.take(key[is_partial]),
                    "value": value_dictionary.take(value[is_partial]),
                }
                yield build_batch(
                    size,
                    pair_no=np.full(size, pair_no),
                    lines=counts[is_partial],
                    **decoded,
                )
            if len(offsets := np.flatnonzero(np.diff(key[~is_partial], prepend=-1))):
                key_counts = np.add.reduceat(counts[~is_partial], offsets)
                mode_counts = np.maximum.reduceat(counts[~is_partial], offsets)
                totals = (
                    [key_counts.sum()],
                    [len(key_counts)],
                    [(mode_counts < key_counts).sum()],
                    [mode_counts.sum()],
                )
                yield build_batch(
                    1, pair_no=[pair_no], **dict(zip(_TOTAL_COLUMNS, totals))
                )

    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffered_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _CHUNK_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def count_unsorted_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield from count_chunk(
                chunk["line"].combine_chunks(), np.ones(len(chunk), bool), pairs
            )

    def count_sorted_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            hashes = chunk["hash"].to_numpy()
            key_numbers = chunk["key_no"].to_numpy()
            lines = chunk["line"].combine_chunks()
            is_boundary = (hashes == hashes[0]) | (hashes == hashes[-1])
            for key_no in np.unique(key_numbers):
                active_pairs = {
                    pair_no: pair
                    for pair_no, pair in pairs.items()
                    if pair[0] == keys[key_no]
                }
                yield from count_chunk(
                    lines.filter(key_numbers == key_no),
                    is_boundary[key_numbers == key_no],
                    active_pairs,
                )

    schema = ", ".join(
        [
            "pair_no long, key binary, value binary",
            *(f"{name} long" for name in _TOTAL_COLUMNS),
        ]
    )
    string_cols = {name: F.col(f"`{name}`").cast("string") for name in columns}
    serialized_row = (
        F.concat_ws("|", *map(_escape_text, string_cols.values()))
        .cast("binary")
        .alias("line")
    )
    if not shuffle_by_key:
        return rows.select(serialized_row).mapInArrow(count_unsorted_partition, schema)
    hashes = F.array(
        *(
            F.when(string_cols[key].isNotNull(), F.xxhash64(string_cols[key]))
            for key in keys
        )
    )
    # Range boundaries can fall between any two blocks of 1,024 input rows, which splits a hot key even within one file.
    block_id = F.shiftright(F.monotonically_increasing_id(), 10)
    return (
        rows.select(serialized_row, hashes.alias("hashes"), block_id.alias("origin"))
        .select("line", "origin", F.posexplode("hashes").alias("key_no", "hash"))
        .where("hash IS NOT NULL")
        .repartitionByRange(
            max(
                get_shuffle_partitions(rows.sparkSession),
                row_count * len(keys) // _LINES_PER_TASK,
            ),
            "hash",
            "origin",
        )
        .sortWithinPartitions("hash")
        .mapInArrow(count_sorted_partition, schema)
    )


def _escape_text(text: Column) -> Column:
    escaped = F.replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\/")
    )
    return F.coalesce(escaped, F.lit(_NULL_SENTINEL.decode()))
