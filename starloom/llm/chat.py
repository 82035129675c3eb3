"""Encode conversations as ChatML token IDs and loss masks, and decode them.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. Roles and texts are tokenized separately and the two special tokens
are inserted as reserved IDs, so no token crosses a text boundary and no text can inject a special token. Control
strings inside a text are also escaped, so the rendered output is safe to tokenize again.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import as_text, with_computed_columns
from starloom.llm.words import prefix_sums, find_true_runs
from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.ordering import add_row_numbers
from starloom.sources.scratch import materialize, materialize_counted

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Pre-tokenization pattern for GPT-2 style byte-level BPE. The group needs no backtracking.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# Very long whitespace or non-whitespace runs overflow the pre-tokenizer's stack, so they are encoded in chunks.
_CHUNK_CHARS = 10_000
_LONG_RUN_PATTERN = re.compile(
    rf"(?<!\s)\s{{{_CHUNK_CHARS},}}|(?<!\S)\S{{{_CHUNK_CHARS},}}"
)
_SLICE_BYTES = 2**20


def escape(text: str) -> str:
    """Insert a backslash after each ``<`` that is followed by zero or more backslashes and a ``|``."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


class ChatTemplate:
    """A ChatML tokenizer with loss masking, built on a byte-level BPE vocabulary from `read_merge_ranks`.

    The first unused ID is reserved for the end-of-text token, and the next two are the turn start and end tokens. The
    loss mask covers the text of ``learned_role`` turns and, if ``learn_turn_end`` is set, their end tokens.
    """

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        learned_role: str = "assistant",
        learn_turn_end: bool = False,
    ):
        self.start_id = max(ranks.values()) + 2
        self.end_id = max(ranks.values()) + 3
        special_tokens = {TURN_START: self.start_id, TURN_END: self.end_id}
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=pattern,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._line_break = self._encode("\n")
        self._learned_role = learned_role
        self._learn_turn_end = learn_turn_end

    def assemble(
        self, turns: Sequence[tuple[str, str]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode (role, text) turns as token IDs and a per-token loss mask."""
        segments, is_target = [], []
        for role, text in turns:
            header = self._encode(escape(role).replace("%", "%25").replace("\n", "%0A"))
            segments += [
                [self.start_id, *header, *self._line_break],
                self._encode(escape(text)),
            ]
            segments += [[self.end_id], self._line_break]
            is_learned_role = role == self._learned_role
            is_target += [
                False,
                is_learned_role,
                is_learned_role and self._learn_turn_end,
                False,
            ]
        offsets = prefix_sums(list(map(len, segments)))
        targets = np.flatnonzero(is_target)
        starts, ends = (
            np.bincount(offsets[indices], minlength=offsets[-1] + 1)
            for indices in (targets, targets + 1)
        )
        return (
            np.fromiter(chain.from_iterable(segments), np.int32),
            np.cumsum(starts - ends)[:-1] > 0,
        )

    def render(self, ids: np.ndarray) -> str:
        """Decode token IDs to text, keeping special tokens and escapes."""
        return self._encoding.decode(ids.tolist())

    def read_turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode token IDs back into (role, text) turns."""
        spans = zip(
            np.flatnonzero(ids == self.start_id), np.flatnonzero(ids == self.end_id)
        )
        turns = (
            self.render(ids[start + 1 : end]).split("\n", 1) for start, end in spans
        )
        return [
            (unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text))
            for role, text in turns
        ]

    def read_loss_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Decode the text covered by the loss mask. Spans are unescaped separately, matching how they were escaped."""
        return "".join(
            unescape(self.render(ids[start:end]))
            for start, end in zip(*find_true_runs(mask))
        )

    def _encode(self, text: str) -> list[int]:
        long_runs = _LONG_RUN_PATTERN.finditer(text) if len(text) > _CHUNK_CHARS else ()
        bounds = [
            0,
            *(
                offset
                for run in long_runs
                for offset in range(*run.span(), _CHUNK_CHARS)[1:]
            ),
            len(text),
        ]
        return list(
            chain.from_iterable(
                self._encoding.encode_ordinary(text[a:b]) for a, b in pairwise(bounds)
            )
        )


def format_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = 256
) -> DataFrame:
    """Tokenize conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``n_parts``, ``ids`` and ``loss_mask``, with one row per conversation. Conversations
    with more than ``turns_per_part`` turns are split into parts, numbered from 0 and distributed across tasks. Turns
    are ordered by ``turn`` (nulls last), with ties broken by role and text. Duplicate rows are kept as separate turns.
    A null role or text is treated as empty, null IDs form a single conversation, and empty input gives empty output.
    """
    if turns_per_part < 1:
        raise ValueError("A part needs at least one turn")
    fields = [
        F.isnull("turn").alias("is_unplaced"),
        "turn",
        *(as_text(name).alias(name) for name in ("role", "text")),
    ]
    with_parts = _assign_parts(
        turns.select("conv_id", F.struct(*fields).alias("turn")), turns_per_part
    )
    parts = with_parts.groupBy("conv_id", "part", "n_parts").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    # Optimizer barrier: directly after an aggregation, Spark would evaluate the UDF once for each of its two outputs.
    parts = parts.withColumn("turns", F.explode(F.array("turns")))

    def encode_batch(turn_lists: pa.Array) -> dict:
        rows = (
            template.assemble([(turn["role"], turn["text"]) for turn in part])
            for part in turn_lists.to_pylist()
        )
        return dict(zip(["ids", "loss_mask"], zip(*rows)))

    output_schema = "ids array<int>, loss_mask array<boolean>"
    return with_computed_columns(
        parts, encode_batch, [F.col("turns")], output_schema, _SLICE_BYTES
    ).drop("turns")


def decode_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each part's token IDs and loss mask into ``turns``, ``loss_text`` and ``rendered`` columns."""

    def decode_batch(id_lists: pa.Array, masks: pa.Array) -> dict:
        ids, masks = (
            [row.values.to_numpy(zero_copy_only=False) for row in lists]
            for lists in (id_lists, masks)
        )
        return {
            "turns": list(map(template.read_turns, ids)),
            "loss_text": list(map(template.read_loss_text, ids, masks)),
            "rendered": list(map(template.render, ids)),
        }

    output_schema = "turns array<struct<role: string, text: string>>, loss_text string, rendered string"
    return with_computed_columns(
        formatted,
        decode_batch,
        [F.col("ids"), F.col("loss_mask")],
        output_schema,
        _SLICE_BYTES,
    )


def _assign_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` and ``n_parts`` to each turn. Only conversations longer than ``max_turns`` need row numbers."""
    sizes = turns.groupBy("conv_id").agg(
        F.expr(f"(count(*) + {max_turns - 1}) div {max_turns}").alias("n_parts")
    )
    long_conversations, count = materialize_counted(sizes.where("n_parts > 1"))
    single_part_cols = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    if not count:
        return turns.withColumns(single_part_cols)
    with_counts = join_lookups(
        turns, Lookup(long_conversations, ["conv_id"], ["n_parts"], match_nulls=True)
    )
    numbered = add_row_numbers(
        with_counts.where("n_parts IS NOT NULL"), ["conv_id", "turn"], "number"
    )
    offsets = materialize(
        numbered.groupBy("conv_id").agg(F.min("number").alias("first"))
    )
    with_offsets = join_lookups(
        numbered, Lookup(offsets, ["conv_id"], ["first"], match_nulls=True)
    )
    multipart = with_offsets.selectExpr(
        "conv_id", "turn", f"(number - first) div {max_turns} AS part", "n_parts"
    )
    return (
        with_counts.where("n_parts IS NULL")
        .withColumns(single_part_cols)
        .unionByName(multipart)
    )
