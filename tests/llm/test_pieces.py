"""Test BPE-dropout against SentencePiece, against a naive reference encoder, and with round trips."""

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.pieces import (
    PieceEncoder,
    decode_pieces,
    encode_pieces,
    should_skip_merge,
)
from starloom.llm.queries import document_pieces, read_table
from starloom.llm.vocabularies import read_piece_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
)
from tests.support import table

FRAGMENTS = [
    "the",
    "re",
    "ing",
    "a",
    "e",
    " ",
    "    ",
    "=",
    "\n",
    "\r",
    ";",
    "é",
    "ж",
    "漢",
    "ａ",
    "🙂",
    "<s>",
    "th" * 30,
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def library(piece_model):
    return sentencepiece.SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def encode(piece_model):
    encoders = {
        dropout: PieceEncoder(read_piece_model(piece_model), dropout)
        for dropout in (0, 0.3)
    }

    def encode_to_lists(texts, dropout, key=0):
        ids, offsets = encoders[dropout].encode(
            texts, np.full(len(texts), key, np.uint64)
        )
        return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]

    return encode_to_lists


def encode_reference(processor, text, dropout, key):
    """Encode text with naive BPE-dropout, rescanning all adjacent pairs before each merge."""
    symbols = list(enumerate(("▁" + text).replace(" ", "▁"))) if text else []
    skipped_merges = set()
    while True:
        pairs = (
            (i, left[0], processor.piece_to_id(left[1] + right[1]))
            for i, (left, right) in enumerate(zip(symbols, symbols[1:]))
        )
        candidates = [
            (-processor.get_score(piece_id), i, offset, piece_id)
            for i, offset, piece_id in pairs
            if piece_id
        ]
        candidates = [
            candidate for candidate in candidates if candidate[2:] not in skipped_merges
        ]
        if not candidates:
            break
        _, index, offset, piece_id = min(candidates)
        if should_skip_merge(key + offset, piece_id, dropout):
            skipped_merges.add((offset, piece_id))
        else:
            symbols[index : index + 2] = [(offset, processor.id_to_piece(piece_id))]
    pieces = (
        (
            [symbol]
            if processor.piece_to_id(symbol)
            else [f"<0x{byte:02X}>" for byte in symbol.encode()]
        )
        for _, symbol in symbols
    )
    return [
        processor.piece_to_id(piece)
        for symbol_pieces in pieces
        for piece in symbol_pieces
    ]


@settings(deadline=None, database=None)
@given(texts=TEXTS_STRATEGY)
def test_ids_match_sentencepiece_without_dropout(encode, library, texts):
    assert encode(texts, 0) == library.encode(texts)


@settings(deadline=None, database=None)
@given(texts=TEXTS_STRATEGY, key=st.integers(0, 2**64 - 1))
def test_dropout_matches_reference_encoder(encode, library, texts, key):
    assert encode(texts, 0.3, key) == [
        encode_reference(library, text, 0.3, key) for text in texts
    ]


def test_very_long_texts_match_sentencepiece(encode, library):
    texts = [generate_text(2, 150_000), "ab" * 20_000, " " * 9_000]
    assert encode(texts, 0) == library.encode(texts)


def test_merge_skip_rate_matches_dropout():
    positions = np.arange(200_000, dtype=np.uint64)
    piece_ids = np.full(200_000, 261, np.uint64)
    skip_rates = [
        should_skip_merge(positions, piece_ids, dropout).mean()
        for dropout in (0, 0.1, 1)
    ]
    assert skip_rates == pytest.approx([0, 0.1, 1], abs=0.003)


@pytest.mark.parametrize("dropout", [0.1, 1.0])
def test_edge_case_texts_round_trip(odd_docs, piece_model, dropout):
    encoded_df = encode_pieces(odd_docs, piece_model, dropout).drop("text")
    decoded_rows = collect_by_doc_id(
        decode_pieces(encoded_df, piece_model), "text", "ids", "n_pieces"
    )
    assert [text for text, *_ in decoded_rows] == EDGE_CASE_TEXTS
    assert decoded_rows[:2] == [(None, None, 0), ("", [], 0)]


def test_segmentation_depends_on_seed_and_key_but_not_partitioning(spark, piece_model):
    docs = make_documents(spark, [generate_text(3, 80)] * 3)
    baseline_ids = collect_by_doc_id(encode_pieces(docs, piece_model, seed=1), "ids")
    assert (
        collect_by_doc_id(encode_pieces(docs.coalesce(1), piece_model, seed=1), "ids")
        == baseline_ids
    )
    assert (
        len(
            set(
                map(
                    tuple,
                    baseline_ids
                    + collect_by_doc_id(
                        encode_pieces(docs, piece_model, seed=2), "ids"
                    ),
                )
            )
        )
        == 6
    )


def test_decode_skips_control_and_invalid_ids(spark, piece_model, library):
    ids = [1, *library.encode("ok"), None, -7, 10**6, library.piece_to_id("<0xFF>"), 2]
    decoded_df = decode_pieces(table(spark, "ids array<int>", [(ids,)]), piece_model)
    assert decoded_df.first().text == "ok�"


def test_query_returns_ids_decodable_by_sentencepiece(spark, small_data, library):
    texts = collect_by_doc_id(read_table(spark, small_data, "documents"), "text")
    ids, counts, round_trips = zip(
        *collect_by_doc_id(
            document_pieces(spark, small_data), "ids", "n_pieces", "round_trip"
        )
    )
    assert (
        library.decode(list(ids)) == texts
        and all(round_trips)
        and list(counts) == list(map(len, ids))
    )
    assert 1.05 < sum(counts) / sum(map(len, library.encode(texts))) < 1.4
