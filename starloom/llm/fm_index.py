"""An FM-index over an integer sequence, with batched pattern search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and for the level-wise layout of
the wavelet tree Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015).
"""

from __future__ import annotations

import numpy as np

from starloom.llm.words import prefix_sums, sort_with_indices


class FmIndex:
    """A wavelet tree over the Burrows-Wheeler transform of positive ``symbols``, plus a sampled suffix array.

    A *row* is an index into the suffix array. The tree partitions on the least significant bit first, so its leaves
    are sorted too. Following a symbol's ranks from a row down to the leaves therefore computes the LF mapping: the
    row of the suffix with that symbol prepended.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        text = np.append(symbols, 0).astype(np.uint32)
        suffixes = suffix_array(text)
        self._rows = len(text)
        is_sampled = suffixes % sample_rate == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)
        self._levels = []
        bwt = text.take(suffixes - 1)
        for bit in range(int(text.max()).bit_length()):
            is_set = bwt & (1 << bit) != 0
            self._levels.append(_RankBitVector(is_set))
            bwt = np.concatenate([bwt.compress(~is_set), bwt.compress(is_set)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the occurrence count of each pattern ``symbols[start:start + length]``.

        Uses backward search. Pattern symbols must not exceed the largest symbol in the index.
        """
        rows = np.zeros((2, len(starts)), np.int64)
        rows[1] = self._rows
        active, match_length = np.flatnonzero(lengths), 0
        while len(active):
            match_length += 1
            next_symbols = symbols[starts[active] + lengths[active] - match_length]
            intervals = rows[:, active]
            for bit, level in enumerate(self._levels):
                intervals = level.descend(intervals, next_symbols & (1 << bit) != 0)
            rows[:, active] = intervals
            active = active[
                (intervals[0] < intervals[1]) & (lengths[active] > match_length)
            ]
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            steps = steps + 1
            for level in self._levels:
                rows = level.descend(rows, level.get(rows))
        return positions


class _RankBitVector:
    """A packed bit vector that stores a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little").tobytes()
        self._words = np.frombuffer(packed + bytes(8 - len(packed) % 8 + 8), "<u8")
        self._ones_before = prefix_sums(np.bitwise_count(self._words))
        self._zeros = len(bits) - self._ones_before[-1]

    def get(self, indices: np.ndarray) -> np.ndarray:
        return self._words[indices >> 6] >> (indices & 63).astype(np.uint64) & 1 != 0

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index."""
        mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - 1
        return self._ones_before[indices >> 6] + np.bitwise_count(
            self._words[indices >> 6] & mask
        )

    def descend(self, indices: np.ndarray, is_set: np.ndarray) -> np.ndarray:
        """Map each index to the next level's ones partition if ``is_set``, else to the preceding zeros partition."""
        ranks = self.rank(indices)
        return np.where(is_set, self._zeros + ranks, indices - ranks)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique 0 sentinel.

    Uses prefix doubling. Each pass sorts only the suffixes that are still tied.
    """
    order = np.arange(len(text))
    tied = np.arange(len(text))
    ranks = text.astype(np.int64)
    base = max(len(text), int(text.max()) + 1)
    prefix_length = 1
    while len(tied):
        suffixes = order.take(tied)
        keys, indices = sort_with_indices(
            ranks.take(suffixes) * base
            + ranks.take(suffixes + prefix_length, mode="clip")
        )
        order[tied] = suffixes = suffixes.take(indices)
        is_boundary = np.diff(keys, prepend=-1, append=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_length = 2 * prefix_length
    return order
