"""Read the vocabulary files of public tokenizers. The files are opened only by the process that builds the plan."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import sentencepiece

_WORD_START = "▁"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary.

    ``surfaces`` holds the decoded bytes of each ID, with a space for the word-start marker and empty bytes for control
    pieces. ``scores`` maps regular piece IDs to scores. ``byte_ids`` lists any byte-fallback IDs, sorted by byte value.
    """

    surfaces: list[bytes]
    scores: dict[int, float]
    byte_ids: list[int]
    adds_space: bool


def read_piece_model(path: str) -> PieceModel:
    """Read the vocabulary from a SentencePiece ``.model`` file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    surfaces, scores, byte_ids = [], {}, []
    for piece_id in range(model.vocab_size()):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            surfaces.append(bytes([int(piece[1:-1], 16)]))
            byte_ids.append(piece_id)
        elif (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            surfaces.append(b"")
        else:
            surfaces.append(piece.replace(_WORD_START, " ").encode())
            scores[piece_id] = model.get_score(piece_id)
    byte_ids.sort(key=surfaces.__getitem__)
    return PieceModel(
        surfaces, scores, byte_ids, model.normalize("a").startswith(_WORD_START)
    )


def read_word_pieces(path: str) -> list[bytes]:
    """Read pieces from a SentencePiece ``.model`` or WordPiece ``vocab.txt``. Word-initial ones start with a space."""
    if Path(path).suffix == ".model":
        return [surface for surface in read_piece_model(path).surfaces if surface]
    lines = Path(path).read_bytes().split()
    return [
        line[2:] if line.startswith(b"##") and len(line) > 2 else b" " + line
        for line in lines
    ]


def read_merge_ranks(path: str) -> dict[bytes, int]:
    """Read the mapping from token to merge rank (its ID) from a ``.tiktoken`` file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
