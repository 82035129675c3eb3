"""Group near-duplicate documents by the SimHash of their word shingles.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002). Texts are read once, and only IDs and
fingerprints are shuffled. Fingerprints are deduplicated first, so exact duplicates add no comparisons.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.anchors import find_spanning_edges
from starloom.llm.batches import as_text, unpack_struct, with_computed_columns
from starloom.llm.words import (
    NON_WHITESPACE_BYTES,
    SPACE,
    Words,
    prefix_sums,
    sliding_windows,
    build_translation_table,
)
from starloom.operators.components import find_connected_components
from starloom.operators.lookup import Lookup, join_lookups
from starloom.sources.scratch import materialize

_WORDS = build_translation_table(NON_WHITESPACE_BYTES, lower=True)
_HASH_SEED = 42
_SLICE_BYTES = 2**19
# Lookup table of per-bit votes for each byte value: +1 if the bit is set, otherwise -1.
_BIT_VOTES = (np.arange(256)[:, None] >> np.arange(8) & 1) * 2.0 - 1


def with_simhash(docs: DataFrame, shingle: int = 4, text: str = "text") -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint`` of each full text, replacing an existing column with that name.

    Texts are split on ASCII whitespace and A-Z is lowercased. Each window of ``shingle`` words, or all words of a
    shorter text, is joined with spaces and hashed with XXH64. A bit is 1 if it is set in more than half of the hashes,
    so a tie gives 0. Null texts and texts without words have fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("A shingle needs at least one word")
    return with_computed_columns(
        docs,
        partial(_simhash, shingle),
        [as_text(text)],
        "fingerprint long",
        _SLICE_BYTES,
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Return the ``key``, ``fingerprint`` and ``component_id`` of every row, dropping other columns.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. A connected component's ID is
    its smallest non-null key. Rows with null keys are included, and a component with only null keys has a null ID.
    Duplicate rows are preserved, and sharing a key does not connect rows. Empty input gives empty output.
    """
    fingerprints_df, components_df = _find_components(
        docs, shingle, max_distance, text, key
    )
    ids_df = materialize(
        components_df.groupBy("root").agg(F.min("key").alias("component_id"))
    )
    mapping_df = materialize(
        join_lookups(components_df, Lookup(ids_df, ["root"], ["component_id"])).drop(
            "key", "root"
        )
    )
    return join_lookups(
        fingerprints_df, Lookup(mapping_df, ["fingerprint"], ["component_id"])
    ).withColumnRenamed("key", key)


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row from each of the `near_duplicate_groups`, with all columns unchanged.

    The row with the smallest key is kept, with null keys sorted last. Ties are broken by the smallest fingerprint
    and then the smallest text. Null, empty and whitespace-only texts form one group.
    """
    fingerprints_df, components_df = _find_components(
        docs, shingle, max_distance, text, key
    )
    canonical_row = F.min(F.struct(F.isnull("key"), "key", "fingerprint")).alias("best")
    canonical_df = (
        components_df.groupBy("root")
        .agg(canonical_row)
        .select("best.key", "best.fingerprint")
    )
    packed_df = docs.select(
        F.struct("*").alias("row"), F.col(key).alias("key"), F.col(text).alias("text")
    )
    duplicate_keys_df = materialize(
        fingerprints_df.groupBy("key").count().where("count > 1")
    )
    deduped_df = _filter_by_keys(
        packed_df,
        _filter_by_keys(canonical_df, duplicate_keys_df, ["key"], "left_anti"),
        ["key"],
    ).select("row")
    if not duplicate_keys_df.isEmpty():
        ambiguous_df = with_simhash(
            _filter_by_keys(packed_df, duplicate_keys_df, ["key"]), shingle
        )
        row_number = F.row_number().over(
            Window.partitionBy("key", "fingerprint").orderBy("text", F.to_json("row"))
        )
        first_rows_df = ambiguous_df.withColumn("place", row_number).where("place = 1")
        deduped_df = deduped_df.union(
            _filter_by_keys(first_rows_df, canonical_df, ["key", "fingerprint"]).select(
                "row"
            )
        )
    return deduped_df.select(unpack_struct("row", docs.columns))


def _find_components(
    docs: DataFrame, shingle: int, max_distance: int, text: str, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and each distinct fingerprint's smallest key and component ``root``."""
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    fingerprints_df = materialize(with_simhash(texts, shingle).drop("text"))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    roots_df = find_connected_components(find_spanning_edges(distinct_df, max_distance))
    components_df = join_lookups(
        distinct_df, Lookup(roots_df, {"node": "fingerprint"}, ["root"])
    )
    return fingerprints_df, components_df.withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, join_keys: list[str], how: str = "left_semi"
) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join against ``other_df``."""
    keys_df = other_df.select(*(F.col(key).alias(f"other_{key}") for key in join_keys))
    return df.join(
        keys_df, [F.equal_null(key, f"other_{key}") for key in join_keys], how
    )


def _simhash(shingle: int, texts: pa.Array) -> dict:
    words = Words(texts, _WORDS)
    normalized = np.frombuffer(words.folded, np.uint8)
    keep_mask = normalized != SPACE
    keep_mask[words.ends] = True
    joined = normalized[keep_mask].tobytes()
    offsets = prefix_sums(words.ends - words.starts + 1)

    row_indices, window_starts, lengths = sliding_windows(words.bounds, shingle)
    spans = zip(
        offsets[window_starts].tolist(), (offsets[window_starts + lengths] - 1).tolist()
    )
    shingles = [joined[start:end] for start, end in spans]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(shingles)
    )

    histograms = (
        np.bincount(row_indices * 256 + byte, minlength=len(texts) * 256)
        for byte in hashes.view("8u1").T
    )
    votes = np.hstack(
        [histogram.reshape(-1, 256) @ _BIT_VOTES for histogram in histograms]
    )
    return {
        "fingerprint": np.packbits(votes > 0, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }
