"""Count greedy longest-match word pieces in linear time, without materializing the pieces.

The vocabulary is stored as a trie. On a mismatch, the node's failure link gives the node at which to resume, and a
precomputed count gives the number of completed pieces, so no byte is read twice. See Song et al., "Fast
WordPiece Tokenization" (2021).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.batches import as_text, with_computed_columns
from starloom.llm.words import (
    NON_WHITESPACE_BYTES,
    Words,
    prefix_sums,
    build_translation_table,
)

_WORDS = build_translation_table(NON_WHITESPACE_BYTES)
# Each distinct word is tokenized once per slice, so larger slices save work.
_SLICE_BYTES = 6 * 2**20
_ROOT = 0


def count_tokens(
    docs: DataFrame, pieces: Iterable[bytes], text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each full text, replacing existing columns with those names.

    ``pieces`` comes from `read_word_pieces`. Texts are split on ASCII whitespace, with no limit on word length. A word
    that greedy matching cannot tokenize counts as one unknown token, which is included in ``n_tokens``. Null and empty
    texts get zero counts. Rows are counted independently, including duplicates. Empty input gives empty output.
    """
    kernel = partial(_count_batch, LongestMatchAutomaton(pieces))
    return with_computed_columns(
        docs,
        kernel,
        [as_text(text)],
        "n_words long, n_tokens long, n_unknown long",
        _SLICE_BYTES,
    )


class LongestMatchAutomaton:
    """A byte-level trie of the vocabulary. Matching a word starts at the node for a leading space."""

    def __init__(self, pieces: Iterable[bytes]):
        pieces = set(pieces)
        prefixes = sorted(
            {b"", b" "}
            | {piece[: end + 1] for piece in pieces for end in range(len(piece))},
            key=len,
        )
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        self._word_start = node_by_prefix[b" "]
        self._edges: list[dict[int, int]] = [{} for _ in prefixes]
        self._links: list[int | None] = [None] * len(prefixes)
        self._popped = [0] * len(prefixes)
        for node, prefix in enumerate(prefixes[1:], 1):
            parent = node_by_prefix[prefix[:-1]]
            byte = prefix[-1]
            self._edges[parent][byte] = node
            self._links[node], self._popped[node] = (
                (_ROOT, 1) if prefix in pieces else self._failure(parent, byte)
            )

    def _failure(self, parent: int, byte: int) -> tuple[int | None, int]:
        """Return a non-terminal node's failure link and pop count, following links from ``parent`` to match ``byte``."""
        node = self._links[parent]
        pop_count = self._popped[parent]
        while node is not None and byte not in self._edges[node]:
            node, pop_count = self._links[node], pop_count + self._popped[node]
        return (None, 0) if node is None else (self._edges[node][byte], pop_count)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if it cannot be tokenized."""
        edges = self._edges
        failure_links = self._links
        pop_counts = self._popped
        node, total = self._word_start, 0
        for byte in word:
            while byte not in edges[node]:
                total += pop_counts[node]
                if (node := failure_links[node]) is None:
                    return 0
            node = edges[node][byte]
        while node != _ROOT:
            total += pop_counts[node]
            if (node := failure_links[node]) is None:
                return 0
        return total


def _count_batch(automaton: LongestMatchAutomaton, texts: pa.Array) -> dict:
    words = Words(texts, _WORDS)
    word_ids, distinct_words = words.numbered()
    counts = np.fromiter(
        map(automaton.count, distinct_words.to_numpy(zero_copy_only=False)), np.int32
    )[word_ids]
    n_known, n_unknown = (
        np.diff(prefix_sums(values)[words.bounds]) for values in (counts, counts == 0)
    )
    return {
        "n_words": np.diff(words.bounds),
        "n_tokens": n_known + n_unknown,
        "n_unknown": n_unknown,
    }
