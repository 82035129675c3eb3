"""Test the array helpers against pure Python equivalents."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.batches import iter_slices
from starloom.llm.words import (
    ALPHANUMERIC_BYTES,
    Words,
    replace_spans,
    build_translation_table,
)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB9 .\n\x00é漢🙂", max_size=12), max_size=5))
def test_words_and_offsets_match_regex(texts):
    words = Words(
        pa.array(texts, pa.string()),
        build_translation_table(ALPHANUMERIC_BYTES, lower=True),
    )
    word_ids, vocabulary = words.numbered()
    offsets = map(words.code_point_offsets, (words.starts, words.ends))
    assert list(
        zip(
            words.text_at(words.starts), vocabulary.take(word_ids).to_pylist(), *offsets
        )
    ) == [
        (text_index, match[0].encode().lower(), *match.span())
        for text_index, text in enumerate(texts)
        for match in re.finditer("[^ .\n\x00]+", text)
    ]


def test_overlapping_and_adjacent_spans_are_replaced_once():
    assert (
        replace_spans("0123456789", [(7, 10), (0, 2), (1, 3), (3, 4), (8, 9)], "#")
        == "#456#"
    )
    assert replace_spans("kept", [], "#") == "kept"


def test_slices_respect_byte_limit_without_splitting_oversized_rows():
    texts = ["short"] * 50 + ["x" * 1000] + ["short"] * 50
    batches = [batch for (batch,) in iter_slices([pa.array(texts)], 100)]
    assert [text for batch in batches for text in batch.to_pylist()] == texts
    assert all(batch.nbytes <= 100 or len(batch) == 1 for batch in batches)
