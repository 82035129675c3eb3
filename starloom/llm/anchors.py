"""Link 64-bit fingerprints within a Hamming distance threshold, using the anchor points of a covering code.

See Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce" (2014). Every word lies
within the covering radius of one codeword, its home anchor, so any word within the threshold of it lies within radius
plus threshold of that anchor. Each fingerprint is replicated as a probe to the anchors in that range and compared with
their residents, the fingerprints that have that home anchor.

A code on all 64 bits would need tens of thousands of replicas per fingerprint. However, two fingerprints within 4 bits
differ in at most 2 bits of one half or at most 1 bit of the other, and likewise for other thresholds. Each half is
therefore covered separately by the perfect Hamming code of length 31, which has radius 1 and 2**26 anchors. A pair is
only compared at the larger of its two home anchors. At distance 4, the average replication factor is about 90.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.hashing import stable_fraction
from starloom.llm.batches import map_batches
from starloom.llm.words import sort_with_indices
from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.sizing import get_shuffle_partitions, repartition_if_small
from starloom.sources.scratch import materialize, materialize_counted

MAX_DISTANCE = 7
_CODE_BITS = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1
_SAMPLES_PER_TILE = 64
# Up to this many residents, brute-force comparison is cheaper than sorting the cell.
_SMALL_CELL_THRESHOLD = 32


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 4096
) -> DataFrame:
    """Return edges spanning the connected components formed by linking fingerprints within ``max_distance`` bits.

    ``fingerprints`` must have a ``fingerprint`` column of distinct longs. Each task emits a spanning forest rather
    than all matching pairs. A skewed anchor, with more than about ``tile_size`` residents or probes, is split into
    tiles that are distributed across tasks.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must lie between 0 and {MAX_DISTANCE} bits")
    cells = assign_cells(fingerprints.select("fingerprint"), max_distance, tile_size)
    partitioned = cells.repartition(
        get_shuffle_partitions(cells.sparkSession), "cell"
    ).sortWithinPartitions("cell")
    # A retried task may produce a different forest. Materialize so that readers never see a mix of two attempts.
    return materialize(
        map_batches(
            partitioned,
            partial(_link_cells, max_distance),
            "fingerprint long, linked long",
        )
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each fingerprint, per half, to its home ``anchor`` as a ``resident`` and to nearby ones as a probe."""
    halves = (
        F.shiftright("fingerprint", 32 * half).bitwiseAND(2**_CODE_BITS - 1)
        for half in range(2)
    )
    words = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*halves)).alias("half", "word")
    )
    # The mask table depends only on the distance: 5,553 rows at distance 4 and 72,978 at the maximum.
    flip_masks = F.broadcast(
        fingerprints.sparkSession.createDataFrame(
            _build_anchor_flip_masks(max_distance)
        )
    )
    replicas = words.withColumn("syndrome", _syndrome(F.col("word"))).join(
        flip_masks, ["half", "syndrome"]
    )
    pruned = replicas.where("(word ^ flips) >= (word ^ home_flips)")
    return pruned.selectExpr(
        "(word ^ flips) * 2 + half AS anchor", "fingerprint", "resident"
    )


def _syndrome(word: Column) -> Column:
    """Return the XOR of the 1-based set bit positions: 0 for a codeword, otherwise the bit to flip to reach one."""
    masks = (
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check & 1)
        for check in range(_CHECK_BITS)
    )
    return sum(
        F.shiftleft(F.bit_count(word.bitwiseAND(mask)) % 2, check)
        for check, mask in enumerate(masks)
    )


def _build_anchor_flip_masks(max_distance: int) -> pa.Table:
    """Build the XOR masks that reach every codeword within radius plus threshold, for each half and syndrome."""
    rows = []
    for half, threshold in enumerate(
        [max_distance // 2, (max_distance - 1) // 2][: max_distance + 1]
    ):
        for weight in range(_COVERING_RADIUS + threshold + 1):
            for positions in combinations(range(1, _CODE_BITS + 1), weight):
                syndrome = reduce(xor, positions, 0)
                flips = sum(1 << position for position in positions) >> 1
                for is_resident in (
                    (False, True) if weight <= _COVERING_RADIUS else (False,)
                ):
                    rows.append(
                        (half, syndrome, flips, 1 << syndrome >> 1, is_resident)
                    )
    return pa.table(
        dict(zip(["half", "syndrome", "flips", "home_flips", "resident"], zip(*rows)))
    )


def assign_cells(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Assign each fingerprint replica to a ``cell``: an anchor, or one tile in the grid of a skewed anchor.

    Residents are replicated across one grid row and probes across one column, so each pair shares exactly one tile.
    Grid sizes are estimated from a sample, which affects only where a pair is compared, not whether it is.
    """
    fraction = min(1.0, _SAMPLES_PER_TILE / tile_size)
    sample = assign_anchors(
        fingerprints.where(stable_fraction("fingerprint", seed=1) < fraction),
        max_distance,
    )
    axes = {"rows": F.col("resident"), "columns": ~F.col("resident")}
    grids = sample.groupBy("anchor").agg(
        *(
            (F.floor(F.count_if(cond) / (fraction * tile_size)) + 1).alias(name)
            for name, cond in axes.items()
        )
    )
    skewed_anchors, num_skewed = materialize_counted(grids.where("rows * columns > 1"))
    replicas = assign_anchors(repartition_if_small(fingerprints), max_distance)
    if not num_skewed:
        return replicas.withColumnRenamed("anchor", "cell")
    with_grid_size = join_lookups(
        replicas, Lookup(skewed_anchors, ["anchor"], list(axes))
    ).fillna(1, list(axes))
    salted = with_grid_size.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), if(resident, rows, columns)) AS own",
        "explode(sequence(0L, if(resident, columns, rows) - 1)) AS other",
    )
    cell_expr = (
        "xxhash64(anchor, if(resident, own, other), if(resident, other, own)) AS cell"
    )
    return salted.selectExpr(cell_expr, "fingerprint", "resident")


def _link_cells(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from batches sorted by cell. The last cell of a batch is buffered, as it may continue in the next."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        cells = rows["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        yield _build_spanning_forest(rows[:last_cell_start], max_distance)
        pending = rows[last_cell_start:]
    if pending is not None:
        yield _build_spanning_forest(pending, max_distance)


def _build_spanning_forest(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return edges connecting each probe to the matching residents of its cell, with no cycles within a cell."""
    cells = batch["cell"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    is_resident = batch["resident"].to_numpy(zero_copy_only=False)
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(cells))
    for probes, residents in candidate_pairs(cells, bits, is_resident, max_distance):
        is_match = np.bitwise_count(bits[probes] ^ bits[residents]) <= max_distance
        roots = _union_components(roots, probes[is_match], residents[is_match])
    edges = np.column_stack([fingerprints, fingerprints[roots]])
    edges = np.unique(edges[edges[:, 0] != edges[:, 1]], axis=0)
    return pa.record_batch({"fingerprint": edges[:, 0], "linked": edges[:, 1]})


def candidate_pairs(
    cells: np.ndarray, bits: np.ndarray, is_resident: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-cell (probe, resident) indices that together include every pair within ``max_distance``.

    ``cells`` must be sorted. The number of anchors is fixed, so with billions of fingerprints each has hundreds of
    residents. In such large cells the bits are split into ``max_distance + 1`` blocks. By the pigeonhole principle, a
    matching pair is identical in at least one block, so only pairs that share a block value are compared.
    """
    resident_cells = cells[is_resident]
    large_cells = resident_cells[_SMALL_CELL_THRESHOLD:][
        resident_cells[_SMALL_CELL_THRESHOLD:]
        == resident_cells[:-_SMALL_CELL_THRESHOLD]
    ]
    in_large_cell = np.isin(cells, np.unique(large_cells))
    yield from _iter_candidate_pairs(
        np.flatnonzero(~in_large_cell), cells[~in_large_cell], is_resident
    )
    indices = np.flatnonzero(in_large_cell)
    cell_ids = np.unique(cells[indices], return_inverse=True)[1]
    for block in range(max_distance + 1):
        mask = np.uint64(sum(1 << bit for bit in range(block, 64, max_distance + 1)))
        values, value_ids = np.unique(bits[indices] & mask, return_inverse=True)
        groups, sort_order = sort_with_indices(cell_ids * len(values) + value_ids)
        yield from _iter_candidate_pairs(indices[sort_order], groups, is_resident)


def _iter_candidate_pairs(
    indices: np.ndarray, groups: np.ndarray, is_resident: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair every probe with the n-th resident of its group on the n-th iteration. ``groups`` must be sorted."""
    resident_mask = is_resident[indices]
    residents = indices[resident_mask]
    probes = indices[~resident_mask]
    cursor, stop = (
        np.searchsorted(groups[resident_mask], groups[~resident_mask], side)
        for side in ("left", "right")
    )
    while (has_next := cursor < stop).any():
        probes = probes[has_next]
        cursor = cursor[has_next]
        stop = stop[has_next]
        yield probes, residents[cursor]
        cursor += 1


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find over the (left, right) edges and return the root of every node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
