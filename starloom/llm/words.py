"""Vectorized tokenization of text batches, with words stored as offsets into a single byte buffer."""

from __future__ import annotations

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

SPACE = ord(" ")
ALPHANUMERIC_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
NON_WHITESPACE_BYTES = bytes(range(0x100)).translate(None, string.whitespace.encode())


def build_translation_table(word_bytes: bytes, lower: bool = False) -> bytes:
    """Build a translation table that maps bytes not in ``word_bytes`` to spaces and, if ``lower``, A-Z to a-z."""
    table = bytes(byte if byte in word_bytes else SPACE for byte in range(0x100))
    return table.lower() if lower else table


class Words:
    """A batch of non-null ``texts``, tokenized with a table from `build_translation_table`.

    ``raw`` holds the newline-terminated UTF-8 texts, and ``folded`` is the translated buffer. Word ``i`` is
    ``folded[starts[i]:ends[i]]``. Text ``t`` begins at byte ``offsets[t]`` and has words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, table: bytes):
        encoded = to_utf8_bytes(texts)
        self.raw = b"\n".join([*encoded, b""])
        self.folded = self.raw.translate(table)
        self.offsets = prefix_sums([len(text) + 1 for text in encoded])
        self.starts, self.ends = find_true_runs(
            np.frombuffer(self.folded, np.uint8) != SPACE
        )
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their token IDs and the vocabulary."""
        buffers = [
            None,
            *map(
                pa.py_buffer,
                (
                    prefix_sums(self.ends - self.starts),
                    self.folded.translate(None, b" "),
                ),
            ),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def code_point_offsets(self, positions: np.ndarray) -> np.ndarray:
        """Convert each byte position to a code point offset within its text."""
        continuations = np.flatnonzero(np.frombuffer(self.raw, np.uint8) & 0xC0 == 0x80)
        text_starts = self.offsets[self.text_at(positions)]
        return (
            positions
            - text_starts
            - np.searchsorted(continuations, positions)
            + np.searchsorted(continuations, text_starts)
        )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def prefix_sums(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return cumulative sums with a leading zero: the start offset of each segment, then the end of the last."""
    sums = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=sums[1:])
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length pair."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2].copy(), edges[1::2].copy()


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative ``keys`` and return the sorted keys and their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        indices = np.argsort(keys, kind="stable")
        return keys[indices], indices
    # Pack each key with its index, since sorting values is several times faster than argsort.
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (2**index_bits - 1)


def sliding_windows(
    bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word index and length of every window of ``width`` words.

    A non-empty text with fewer than ``width`` words yields one shorter window; a text with no words yields none.
    """
    word_counts = np.diff(bounds)
    window_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    text_indices = np.repeat(np.arange(len(word_counts)), window_counts)
    return (
        text_indices,
        concat_ranges(bounds[:-1], window_counts),
        np.minimum(word_counts, width)[text_indices],
    )


def replace_spans(text: str, spans: Iterable[tuple[int, int]], replacement: str) -> str:
    """Merge overlapping or adjacent spans and replace each merged span of ``text`` with ``replacement``."""
    segments, last_end = [], -1
    for start, end in sorted(spans):
        if start > last_end:
            segments.append(text[max(last_end, 0) : start])
        last_end = max(last_end, end)
    return replacement.join([*segments, text[max(last_end, 0) :]])
