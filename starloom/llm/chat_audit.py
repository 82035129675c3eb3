"""Compute checksums of tokenized conversations, for validation against the source data before training."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.llm.batches import map_batches
from starloom.llm.chat import ChatTemplate, decode_conversations

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_FIELDS = ("turns", "loss")


def audit_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one audit row per conversation, using only the token IDs and masks from `format_conversations`.

    ``turns_sha256`` hashes every turn's role and text, each followed by a newline. ``loss_sha256`` hashes the text
    covered by the loss mask. SHA-256 cannot be parallelized, so the parts of a long conversation are streamed through
    a single task, one batch at a time.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parts = decode_conversations(formatted, template).select(
        "conv_id",
        "part",
        "n_parts",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("turns"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.col("loss_text").alias("loss"),
        F.length("rendered").cast("long").alias("formatted_chars"),
    )
    single_part = parts.where("n_parts = 1").withColumns(
        {f"{name}_sha256": F.sha2(name, 256) for name in _DIGEST_FIELDS}
    )
    single_part = single_part.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
    schema = to_arrow_schema(single_part.schema)
    sorted_parts = (
        parts.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part.union(
        map_batches(
            sorted_parts,
            lambda batches: _digest_parts(batches, schema),
            single_part.schema,
        )
    )


def _digest_parts(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for conv_id, parts in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches),
        itemgetter("conv_id"),
    ):
        counts, digests = dict.fromkeys(_COUNT_COLUMNS, 0), {
            name: hashlib.sha256() for name in _DIGEST_FIELDS
        }
        for part in parts:
            for name in counts:
                counts[name] += part[name]
            for name, digest in digests.items():
                digest.update(part[name].encode())
        hex_digests = {
            f"{name}_sha256": digest.hexdigest() for name, digest in digests.items()
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **counts, **hex_digests}], schema
        )
