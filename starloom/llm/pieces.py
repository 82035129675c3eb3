"""SentencePiece BPE encoding and decoding, with deterministic merge dropout.

Candidate merges of adjacent symbols are held in a priority queue, ordered by highest score and then leftmost position.
A hash of the seed, document key, position and piece determines whether each dequeued merge is skipped; see Provilkov
et al., "BPE-Dropout" (2020). There is no RNG state, so the IDs are stable across task retries and repartitioning.

A merge can never span two characters that are not adjacent in any piece. Texts are split at these boundaries into
short runs, each with its own queue, and vectorized operations pop one candidate from every queue at once.
"""

from __future__ import annotations

import heapq
import random
from collections import defaultdict
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import as_text, with_computed_columns
from starloom.llm.vocabularies import PieceModel, read_piece_model
from starloom.llm.words import prefix_sums, concat_ranges

_SLICE_BYTES = 2**19
_RUNS_PER_BLOCK = 2**16
# Longer runs are merged separately with a heap so that they do not stall the whole block.
_LONG_RUN = 48
_POSITION_BITS = 32
_NO_CANDIDATE = 2**62
_TOMBSTONE = -1
_UINT64_MASK = 2**64 - 1


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    dropout: float = 0.1,
    seed: int = 0,
    text: str = "text",
    key: str = "doc_id",
    verify: bool = False,
) -> DataFrame:
    """Tokenize each text, adding or replacing the ``ids`` (piece IDs) and ``n_pieces`` (piece count) columns.

    Each merge is skipped with probability ``dropout``; the segmentation varies with ``seed`` and ``key``. If
    ``verify`` is set, a ``round_trip`` column reports whether the IDs decode to the original text. The model must be
    BPE with byte fallback. To keep encoding lossless, text is not normalized and a literal U+2581 is byte-encoded;
    otherwise the IDs at dropout 0 match SentencePiece. Null text yields null IDs and 0 pieces, and empty text yields
    an empty array. Null keys are valid, duplicate rows get the same IDs, and empty input yields no rows.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout must lie between 0 and 1")
    model = read_piece_model(model_path)
    kernel = partial(
        _encode, PieceEncoder(model, dropout), PieceDecoder(model) if verify else None
    )
    inputs = [
        F.when(F.isnotnull(text), as_text(text)),
        F.xxhash64(F.lit(seed).cast("long"), as_text(key)),
    ]
    output_schema = "ids array<int>, n_pieces long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_computed_columns(docs, kernel, inputs, output_schema, _SLICE_BYTES)


def decode_pieces(df: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Decode each row's piece IDs, adding or replacing the ``text`` column.

    A null array yields null text. Control pieces, null elements and out-of-vocabulary IDs are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = PieceDecoder(read_piece_model(model_path))
    inputs = [F.col(ids).cast("array<int>")]
    return with_computed_columns(
        df, lambda id_lists: {"text": decoder.decode(id_lists)}, inputs, "text string"
    )


def _encode(
    encoder: PieceEncoder, decoder: PieceDecoder | None, texts: pa.Array, keys: pa.Array
) -> dict:
    strings = texts.to_pylist()
    ids, bounds = encoder.encode(strings, keys.to_numpy().view(np.uint64))
    id_lists = pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), ids, mask=texts.is_null()
    )
    result = {"ids": id_lists, "n_pieces": np.diff(bounds)}
    if decoder:
        result["round_trip"] = [
            decoded == original
            for decoded, original in zip(decoder.decode(id_lists), strings)
        ]
    return result


def should_skip_merge(salt, piece, dropout: float):
    """Return whether dropout skips the merge into ``piece``, for ints or uint64 arrays. ``salt`` is key + position."""
    # The multipliers come from SplitMix64.
    mixed = (salt + piece * 0x9E3779B97F4A7C15) & _UINT64_MASK
    mixed = ((mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9) & _UINT64_MASK
    mixed = ((mixed ^ mixed >> 27) * 0x94D049BB133111EB) & _UINT64_MASK
    return mixed >> 32 < round(dropout * 2**32)


class PieceEncoder:
    """BPE encoder with array-backed merge tables. The ID after the last piece is a sentinel that never merges."""

    def __init__(self, model: PieceModel, dropout: float):
        if len(model.byte_ids) != 256:
            raise ValueError("Lossless encoding needs a model with byte fallback")
        vocab = {
            model.surfaces[piece_id].decode(): piece_id for piece_id in model.scores
        }
        self._dropout = dropout
        self._prefix = " " if model.adds_space else ""
        self._byte_ids = np.array(model.byte_ids, np.int32)
        self._no_piece = len(model.surfaces)

        char_ids = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(char_ids) + 2, self._no_piece, np.int32)
        self._character_ids[list(char_ids)] = list(char_ids.values())

        self._priorities = np.full(self._no_piece + 1, _NO_CANDIDATE)
        ranks = np.unique(
            [-score for score in model.scores.values()], return_inverse=True
        )[1]
        self._priorities[list(model.scores)] = ranks << _POSITION_BITS

        splits = (
            (piece[:i], piece[i:]) for piece in vocab for i in range(1, len(piece))
        )
        merges = {
            (vocab[a], vocab[b]): vocab[a + b]
            for a, b in splits
            if a in vocab and b in vocab
        }
        self._merges = _PairTable(merges, self._no_piece + 1, absent=self._no_piece)
        adjacent_pairs = {
            pair
            for piece in vocab
            for pair in pairwise(map(vocab.get, piece))
            if None not in pair
        }
        self._adjacent = _PairTable(
            dict.fromkeys(adjacent_pairs, 1), self._no_piece + 1, absent=0
        )

    def encode(
        self, texts: list[str | None], keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece IDs of all texts and the offsets that delimit each text's IDs."""
        prefixed = [self._prefix + text if text else "" for text in texts]
        bounds = prefix_sums(list(map(len, prefixed)))
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), "<u4")
        symbols = self._character_ids.take(code_points, mode="clip")
        salts = concat_ranges(keys.view(np.int64), np.diff(bounds)).view(np.uint64)

        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = self._adjacent.get(symbols[:-1], symbols[1:]) == 0
        is_boundary[bounds] = True
        run_bounds = np.flatnonzero(is_boundary)
        for first_run in range(0, len(run_bounds) - 1, _RUNS_PER_BLOCK):
            block = run_bounds[first_run : first_run + _RUNS_PER_BLOCK + 1]
            span = slice(block[0], block[-1])
            symbols[span] = self._merge_short_runs(
                symbols[span], salts[span], block - block[0]
            )
        for run in np.flatnonzero(np.diff(run_bounds) > _LONG_RUN):
            span = slice(run_bounds[run], run_bounds[run + 1])
            symbols[span] = self._merge_long_run(
                symbols[span].tolist(), int(salts[span.start])
            )
        return self._with_byte_fallback(symbols, code_points, bounds)

    def _merge_short_runs(
        self, symbols: np.ndarray, salts: np.ndarray, run_bounds: np.ndarray
    ) -> np.ndarray:
        """Apply vectorized merges to all short runs. A merged piece is stored at the index of its first character.

        Each run is a doubly linked list of symbols whose ends point to a shared sentinel slot after the block.
        """
        sentinel = len(symbols)
        symbols = np.append(symbols, np.int32(self._no_piece))
        next_idx = np.arange(1, sentinel + 2)
        prev_idx = np.arange(-1, sentinel)
        next_idx[run_bounds[1:] - 1] = prev_idx[run_bounds[:-1]] = next_idx[
            sentinel
        ] = sentinel
        candidates = self._merges.get(symbols, symbols.take(next_idx))
        queue = self._priorities.take(candidates) | np.arange(sentinel + 1)

        def enqueue_merges(
            positions: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            candidates[positions] = merged_ids = self._merges.get(left, right)
            queue[positions] = self._priorities.take(merged_ids) | positions

        n_pairs = np.diff(run_bounds) - 1
        short_runs = np.flatnonzero((n_pairs > 0) & (n_pairs < _LONG_RUN))
        short_runs = short_runs[
            np.argsort(n_pairs[short_runs].astype(np.uint8), kind="stable")
        ]
        starts = run_bounds[short_runs]
        n_pairs = n_pairs[short_runs]
        while len(starts):
            best = queue.take(starts)
            for offset, first_run in enumerate(
                np.searchsorted(n_pairs, np.arange(1, n_pairs[-1]), "right"), 1
            ):
                np.minimum(
                    best[first_run:],
                    queue[offset:].take(starts[first_run:]),
                    out=best[first_run:],
                )
            active = np.flatnonzero(best < _NO_CANDIDATE)
            starts, n_pairs, left = (
                starts.take(active),
                n_pairs.take(active),
                best.take(active) & (2**_POSITION_BITS - 1),
            )

            piece = candidates.take(left)
            skipped = should_skip_merge(
                salts.take(left), piece.astype(np.uint64), self._dropout
            )
            queue[left.compress(skipped)] = _NO_CANDIDATE
            left, piece = left.compress(~skipped), piece.compress(~skipped)

            right = next_idx.take(left)
            predecessor = prev_idx.take(left)
            successor = next_idx.take(right)
            symbols[left], symbols[right], queue[right] = (
                piece,
                _TOMBSTONE,
                _NO_CANDIDATE,
            )
            next_idx[left], prev_idx[successor] = successor, left
            enqueue_merges(predecessor, symbols.take(predecessor), piece)
            enqueue_merges(left, piece, symbols.take(successor))
        return symbols[:sentinel]

    def _merge_long_run(self, symbols: list[int], salt: int) -> list[int]:
        """Apply merges to a single run in O(n log n) time using a heap."""
        end = len(symbols)
        next_idx = list(range(1, end + 1))
        prev_idx = list(range(-1, end))
        queue = []

        def enqueue_merge(left: int, right: int) -> None:
            if left >= 0 and right < end:
                piece = self._merges.get_one(symbols[left], symbols[right])
                if piece != self._no_piece:
                    heapq.heappush(
                        queue,
                        (
                            self._priorities.item(piece),
                            left,
                            right,
                            next_idx[right],
                            piece,
                        ),
                    )

        for position in range(end - 1):
            enqueue_merge(position, position + 1)
        while queue:
            _, left, right, successor, piece = heapq.heappop(queue)
            is_current = (
                symbols[left] != _TOMBSTONE
                and next_idx[left] == right
                and next_idx[right] == successor
            )
            if is_current and not should_skip_merge(salt + left, piece, self._dropout):
                symbols[left], symbols[right] = piece, _TOMBSTONE
                next_idx[left], prev_idx[successor] = successor, left
                enqueue_merge(prev_idx[left], left)
                enqueue_merge(left, successor)
        return symbols

    def _with_byte_fallback(
        self, symbols: np.ndarray, code_points: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Remove the tombstones left by merges and encode out-of-vocabulary characters as UTF-8 byte pieces."""
        positions = np.flatnonzero(symbols != _TOMBSTONE)
        ids = symbols.take(positions)
        oov_indices = np.flatnonzero(ids == self._no_piece)
        oov_code_points = code_points[positions[oov_indices]]
        widths = np.ones(len(ids), np.int64)
        widths[oov_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], oov_code_points, "right"
        )
        ids = np.repeat(ids, widths)
        oov_bytes = oov_code_points.tobytes().decode("utf-32-le").encode()
        ids[ids == self._no_piece] = self._byte_ids[np.frombuffer(oov_bytes, np.uint8)]
        return ids, prefix_sums(widths)[np.searchsorted(positions, bounds)]


class _PairTable:
    """A sparse square matrix compressed by row displacement for constant-time lookups."""

    def __init__(self, entries: dict[tuple[int, int], int], size: int, absent: int):
        rows = defaultdict(list)
        for left, right in entries:
            rows[left].append(right)
        self._absent = absent
        self._shifts = np.zeros(size, np.int64)
        occupied = set()
        capacity = 4 * len(entries) + 1
        randrange = random.Random(0).randrange
        for left, rights in sorted(rows.items(), key=lambda row: -len(row[1])):
            shift = randrange(capacity)
            while not occupied.isdisjoint(shift + right for right in rights):
                capacity += 1
                shift = randrange(capacity)
            occupied.update(shift + right for right in rights)
            self._shifts[left] = shift
        lefts, rights = np.array(list(entries), np.int64).reshape(-1, 2).T
        self._owners, self._values = np.full((2, capacity + size), -1, np.int32)
        self._owners[self._shifts[lefts] + rights] = lefts
        self._values[self._shifts[lefts] + rights] = list(entries.values())

    def get(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        slots = self._shifts.take(lefts) + rights
        return np.where(
            self._owners.take(slots) == lefts, self._values.take(slots), self._absent
        )

    def get_one(self, left: int, right: int) -> int:
        slot = self._shifts.item(left) + right
        return (
            self._values.item(slot) if self._owners.item(slot) == left else self._absent
        )


class PieceDecoder:
    """Decodes piece IDs to text by concatenating their bytes."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array([*model.surfaces, b""], pa.binary())
        self._prefix = " " if model.adds_space else ""

    def decode(self, id_lists: pa.ListArray) -> list[str | None]:
        """Decode each list of piece IDs to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
        surfaces = self._surfaces.take(np.minimum(ids, len(self._surfaces) - 1))
        bounds = pa.array(
            prefix_sums(id_lists.value_lengths().fill_null(0).to_numpy()), pa.int32()
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(bounds, surfaces, mask=id_lists.is_null()), b""
        ).to_pylist()
        return [
            (
                None
                if raw is None
                else raw.decode(errors="replace").removeprefix(self._prefix)
            )
            for raw in joined
        ]
