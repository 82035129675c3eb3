"""Column expressions for a homomorphic multiset hash over the paragraphs of a text.

Each paragraph is hashed to a vector, and the fingerprint is the lane-wise sum of these vectors modulo 2**32; see
Bellare and Micciancio, "A New Paradigm for Collision-free Hashing" (1997). The hash is independent of paragraph order
and supports incremental inserts and deletes. Paragraph hashes use only 16 bits per lane, which keeps the sums
comparable as vectors. The hash protects against accidental collisions, not adversarial ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import as_text

LANES = 64
_LANE_BITS = 32
_PARAGRAPH_BITS = 16


def with_fingerprints(
    docs: DataFrame, text: str = "text", name: str = "fingerprint", lanes: int = LANES
) -> DataFrame:
    """Add or replace the column ``name`` with the `fingerprint` of each text, preserving all rows."""
    return docs.withColumn(name, fingerprint(as_text(text), lanes))


def fingerprint(text: Column, lanes: int = LANES) -> Column:
    """Hash the paragraphs (non-empty lines) to an array of ``lanes`` integers. Null or empty text yields all zeros."""
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_paragraph(sums: Column, digest: Column) -> Column:
        return F.transform(
            sums,
            lambda acc, lane: acc
            + F.shiftright(F.xxhash64(lane, digest), 64 - _PARAGRAPH_BITS),
        )

    return F.transform(
        F.aggregate(
            digests, F.array_repeat(F.lit(0).cast("long"), lanes), add_paragraph
        ),
        _wrap_to_int32,
    )


def add_fingerprints(base: Column, delta: Column) -> Column:
    """Add the fingerprint ``delta`` to ``base``, equivalent to inserting its paragraphs at any position."""
    return F.zip_with(
        base, delta, lambda left, right: _wrap_to_int32(left.cast("long") + right)
    )


def delete(base: Column, delta: Column) -> Column:
    """Subtract the fingerprint ``delta`` from ``base``, equivalent to deleting its paragraphs."""
    return F.zip_with(
        base, delta, lambda left, right: _wrap_to_int32(left.cast("long") - right)
    )


def aggregate_fingerprints(
    df: DataFrame,
    keys: Sequence[str] = (),
    name: str = "fingerprint",
    lanes: int = LANES,
) -> DataFrame:
    """Sum fingerprints grouped by ``keys`` (e.g. per source), using map-side partial aggregation."""
    totals = (
        F.sum(F.col(name)[lane].cast("decimal(28, 0)")) % 2**_LANE_BITS
        for lane in range(lanes)
    )
    return df.groupBy(*keys).agg(
        F.array(
            *(_wrap_to_int32(F.zeroifnull(total).cast("long")) for total in totals)
        ).alias(name)
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs two texts share, from 0 to 1. Identical fingerprints score 1.

    The standard error is at most ``1 / sqrt(lanes)``.
    """
    estimate = F.try_divide(
        2 * _dot(left, right), _dot(left, left) + _dot(right, right)
    )
    return F.when(left == right, 1.0).otherwise(
        F.least(F.greatest(estimate, F.lit(0.0)), F.lit(1.0))
    )


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a string with eight lowercase hex digits per lane."""
    hex_lanes = F.transform(
        lanes,
        lambda lane: F.lpad(
            F.hex(lane.cast("long").bitwiseAND(2**_LANE_BITS - 1)), 8, "0"
        ),
    )
    return F.lower(F.array_join(hex_lanes, ""))


def _wrap_to_int32(total: Column) -> Column:
    """Reduce a long modulo 2**32 and reinterpret the bits as a signed 32-bit integer."""
    return F.shiftright(F.shiftleft(total, 64 - _LANE_BITS), 64 - _LANE_BITS).cast(
        "int"
    )


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
