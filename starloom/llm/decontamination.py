"""Detect and remove passages of a training corpus that also appear in a benchmark.

Each task builds a word-level FM-index over its documents, one shard at a time. Benchmark windows (word n-grams) are
found by backward search, and overlapping or adjacent matches are merged into spans. The corpus is never shuffled, so
duplicate documents and common passages cannot cause partition skew.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import Kernel, as_text, with_computed_columns
from starloom.llm.fm_index import FmIndex
from starloom.llm.words import (
    ALPHANUMERIC_BYTES,
    Words,
    prefix_sums,
    concat_ranges,
    replace_spans,
    find_true_runs,
    sliding_windows,
    build_translation_table,
)
from starloom.operators.ordering import SortedRows
from starloom.sources.scratch import materialize

_WORDS = build_translation_table(ALPHANUMERIC_BYTES, lower=True)
_DOCUMENT_END = 1
_FIRST_WORD = 2
_ITEM_OVERHEAD_BYTES = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    shard_bytes: int = 2 * 2**20,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window``
    consecutive words of an item, or the whole item if it is shorter. These columns are added or replaced:

    - ``n_words``, the word count, and ``n_hit``, the number of words covered by a matching window;
    - ``item_ids``, the sorted, distinct IDs of items with a matching window;
    - ``spans``, the runs of matched words: ``start`` and ``end`` in code points, ``first_word`` and ``n_words``;
    - ``clean_text``, the text with each span replaced by a newline.

    Null or empty text in either input has no words. Items with a null ID still match but are omitted from
    ``item_ids``. Duplicate items count once, duplicate documents are all kept, and an empty benchmark matches nothing.

    Each index covers up to ``shard_bytes`` of text, or a single oversized document. The benchmark is sent to tasks in
    blocks of ``block_bytes`` plus at most one item; each additional block costs another pass over the corpus.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select("item_id", as_text("text").alias("text"))
    output_schema = (
        f"n_words long, n_hit long, item_ids array<{items.dtypes[0][1]}>, "
        "spans array<struct<start: long, end: long, first_word: long, n_words: long>>"
    )

    def build_kernel(block: DataFrame) -> Kernel:
        return partial(_scan_shard, _Windows(block.toArrow(), window))

    *blocks, last_block = _blocks(items, block_bytes)
    input_cols = [as_text(text)]
    for block in blocks:
        docs = materialize(
            with_computed_columns(
                docs, build_kernel(block), input_cols, output_schema, shard_bytes
            )
        )
        input_cols = [as_text(text), F.col("item_ids"), F.col("spans")]
    output_schema += ", clean_text string"
    return with_computed_columns(
        docs,
        build_kernel(last_block),
        input_cols,
        output_schema,
        shard_bytes,
        if_null={"clean_text": text},
    )


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Split the benchmark items into one or more blocks of about ``block_bytes`` each."""
    size = (
        F.octet_length(F.concat("text", as_text("item_id"))).cast("long")
        + _ITEM_OVERHEAD_BYTES
    )
    if (items.agg(F.sum(size)).first()[0] or 0) <= block_bytes:
        yield items
        return
    totals = SortedRows(
        items.distinct().withColumn("size", size), items.columns
    ).with_running_total("size", "end")
    blocks = materialize(
        totals.select(
            *items.columns, F.expr(f"(end - size) div {block_bytes}").alias("block")
        )
    )
    for (block_id,) in sorted(blocks.select("block").distinct().collect()):
        yield blocks.where(F.col("block") == block_id).drop("block")


class _Windows:
    """The sliding windows of a block of benchmark items, stored as ranges over the items' word IDs."""

    def __init__(self, items: pa.Table, width: int):
        words = Words(items["text"], _WORDS)
        self.item_ids = items["item_id"].to_pylist()
        self._numbers, self._vocabulary = words.numbered()
        self._items, self._starts, self._lengths = (
            array.astype(np.int32) for array in sliding_windows(words.bounds, width)
        )

    def occurring(
        self, index: FmIndex, vocabulary: pa.Array
    ) -> dict[tuple[int, int, int], set]:
        """Return the item IDs of each distinct window found in the index, keyed by (first row, row count, length)."""
        shard_word_ids = (
            pc.index_in(self._vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[self._numbers]
        )
        missing_counts = prefix_sums(shard_word_ids < 0)
        candidates = np.flatnonzero(
            missing_counts[self._starts] == missing_counts[self._starts + self._lengths]
        )
        lengths = self._lengths[candidates]
        rows, counts = index.search(
            shard_word_ids + _FIRST_WORD, self._starts[candidates], lengths
        )
        matches = defaultdict(set)
        for *key, item in np.column_stack(
            [rows, counts, lengths, self._items[candidates]]
        )[counts > 0].tolist():
            matches[tuple(key)].add(self.item_ids[item])
        return matches


def _scan_shard(
    benchmark: _Windows,
    texts: pa.Array,
    previous_ids: pa.Array | None = None,
    previous_spans: pa.Array | None = None,
) -> dict:
    """Index a shard and search it for benchmark windows. Word positions include a separator after each document."""
    words = Words(texts, _WORDS)
    word_ids, vocabulary = words.numbered()
    index = FmIndex(np.insert(word_ids + _FIRST_WORD, words.bounds[1:], _DOCUMENT_END))
    doc_offsets = words.bounds + np.arange(len(words.bounds))

    matches = benchmark.occurring(index, vocabulary)
    rows, counts, lengths = np.array(list(matches), np.int64).reshape(-1, 3).T
    positions = index.locate(concat_ranges(rows, counts))
    is_hit = np.zeros(doc_offsets[-1], bool)
    is_hit[concat_ranges(positions, np.repeat(lengths, counts))] = True

    item_ids = [set() for _ in range(len(texts))]
    docs_per_match = np.split(
        np.searchsorted(doc_offsets, positions, "right") - 1, np.cumsum(counts)
    )
    for items, doc_indices in zip(matches.values(), docs_per_match):
        for doc_idx in set(doc_indices.tolist()):
            item_ids[doc_idx] |= items
    if previous_ids is not None:
        for doc_idx, (items, spans) in enumerate(
            zip(previous_ids.to_pylist(), previous_spans.to_pylist())
        ):
            item_ids[doc_idx].update(items)
            for span in spans:
                is_hit[doc_offsets[doc_idx] + span["first_word"] :][
                    : span["n_words"]
                ] = True

    spans = _merge_hit_spans(words, doc_offsets, is_hit)
    return {
        "n_words": np.diff(words.bounds),
        "n_hit": [sum(span[-1] for span in doc_spans) for doc_spans in spans],
        "item_ids": [sorted(items - {None}) for items in item_ids],
        "spans": spans,
        "clean_text": [
            (
                replace_spans(
                    texts[doc_idx].as_py(), (span[:2] for span in doc_spans), "\n"
                )
                if doc_spans
                else None
            )
            for doc_idx, doc_spans in enumerate(spans)
        ],
    }


def _merge_hit_spans(
    words: Words, doc_offsets: np.ndarray, is_hit: np.ndarray
) -> list[list[tuple]]:
    """Merge consecutive hit positions into (start, end, first word, word count) spans for each document."""
    starts, ends = find_true_runs(is_hit)
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    char_offsets = words.code_point_offsets(
        np.stack(
            [words.starts[starts - doc_indices], words.ends[ends - doc_indices - 1]]
        )
    )
    spans = [[] for _ in doc_offsets[1:]]
    for doc_idx, *span in np.column_stack(
        [doc_indices, *char_offsets, starts - doc_offsets[doc_indices], ends - starts]
    ).tolist():
        spans[doc_idx].append(tuple(span))
    return spans
