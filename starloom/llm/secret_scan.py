"""Detect credentials using three regex rules and formats learned from labelled examples.

Training examples are the rule matches in a corpus plus any that the caller supplies. State merging builds a
probabilistic automaton for each kind of example. Every token in the corpus is then a candidate, and is flagged if it
is much more likely under a learned format than under both the corpus bigram model and a random-character baseline.
This detects keys that have no ``token =`` prefix without flagging long words and numbers.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise
from operator import le

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.hashing import stable_fraction
from starloom.llm.automata import ALPHABET, CLASS_OF, FormatAutomaton
from starloom.llm.batches import (
    as_text,
    map_batches,
    iter_slices,
    with_computed_columns,
)
from starloom.llm.words import (
    Words,
    replace_spans,
    to_utf8_bytes,
    build_translation_table,
)
from starloom.sources.scratch import materialize

# Maps each rule to its pattern and minimum secret length. The last capture group is the secret.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED_KIND = "format"
REDACTED = "[REDACTED]"

_LETTERS_AND_DIGITS = string.ascii_letters + string.digits
_URL_SAFE = string.digits + string.ascii_letters + "_-"
# Prefix, alphabet and body length of well-known tokens, as documented by their issuers.
_KNOWN_FORMATS = {
    "github": ("ghp_", _LETTERS_AND_DIGITS, 36),
    "gitlab": ("glpat-", _URL_SAFE, 20),
    "google": ("AIza", _URL_SAFE, 35),
    "npm": ("npm_", _LETTERS_AND_DIGITS, 36),
    "stripe": ("sk_live_", _LETTERS_AND_DIGITS, 24),
}

_MIN_TOKEN = RULES["assign"][1]
_TOKEN = re.compile(f"[{re.escape(ALPHABET)}]{{{_MIN_TOKEN},}}")
_TOKEN_BYTES = build_translation_table(ALPHABET.encode())
# These characters can be part of a credential or delimit it, as in a URL or at the end of a sentence.
_PIECE = re.compile("[+/.=]|[^+/.=]+")
_MIN_EXAMPLES = 5
_MAX_EXAMPLE_LENGTH = 256
_MEAN_RANDOM_LENGTH = 32
# Longer tokens are rare, so they skip pruning and are checked against every format.
_MAX_PRUNED_LENGTH = 40


class SecretFormats:
    """Learned secret formats: one automaton per format, and the cost in bits of each character bigram in the corpus."""

    def __init__(
        self,
        automata: list[tuple[str, FormatAutomaton]],
        bigram_counts: Mapping[str, int],
    ):
        self.automata = automata
        self._prose_bits, self._shortest = {}, {}
        for first in ALPHABET + " ":
            counts = {
                second: bigram_counts.get(first + second, 0) + 1
                for second in ALPHABET + " "
            }
            total = sum(counts.values())
            self._prose_bits.update(
                {
                    (first, second): math.log2(total / count)
                    for second, count in counts.items()
                }
            )

    def find(self, token: str, min_bits: float) -> list[tuple[int, int, float, str]]:
        """Return (start, end, score, kind) for each credential in a token, merging overlaps and keeping the best score.

        The score is the log-likelihood ratio, in bits, of the format to the better of the bigram and random baselines.
        """
        if not (automata := self._possible_formats(token, min_bits)):
            return []
        pieces, merged = _PIECE.findall(token), []
        matches = (
            (start, end, score, kind)
            for kind, automaton in automata
            for start, end, score in self._stretches(automaton, pieces, min_bits)
        )
        for start, end, score, kind in sorted(matches):
            if merged and start < merged[-1][1]:
                start, prev_end, *prev_score_and_kind = merged.pop()
                end = max(end, prev_end)
                if prev_score_and_kind[0] >= score:
                    score, kind = prev_score_and_kind
            merged.append((start, end, score, kind))
        return merged

    def _possible_formats(
        self, token: str, min_bits: float
    ) -> list[tuple[str, FormatAutomaton]]:
        """Return formats that could beat the random baseline by ``min_bits`` within the token's alphabet and length."""
        alphabet = _token_alphabet(token)
        if (alphabet, min_bits) not in self._shortest:
            max_costs = [
                _random_cost_bits(length, len(alphabet)) - min_bits + 1e-9
                for length in range(1, _MAX_PRUNED_LENGTH + 1)
            ]
            feasible = (
                map(le, automaton.least_bits(alphabet), max_costs)
                for _, automaton in self.automata
            )
            self._shortest[alphabet, min_bits] = [
                [*by_length, True].index(True) + 1 for by_length in feasible
            ]
        return [
            entry
            for entry, min_length in zip(
                self.automata, self._shortest[alphabet, min_bits]
            )
            if min_length <= len(token)
        ]

    def _stretches(
        self, automaton: FormatAutomaton, pieces: list[str], min_bits: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (start, end, score) for spans of consecutive pieces that score at least ``min_bits``, in a single pass.

        A path starts at every piece. As in the Viterbi algorithm, paths with the same state and character classes are
        pruned to the one that scores best against the random baseline. The path from the token's start is exempt.
        """
        paths, end, prev_char = [], 0, " "
        for piece in pieces:
            paths.append((end, 0, frozenset(), 0.0, 0.0))
            piece_start, end, best_paths = end, end + len(piece), {}
            for start, state, classes, format_bits, bigram_bits in paths:
                state, cost = automaton.follow(state, piece)
                if cost == math.inf:
                    continue
                format_bits = format_bits + cost
                classes = classes.union(map(CLASS_OF.__getitem__, piece))
                bigram_bits += sum(
                    map(
                        self._prose_bits.__getitem__,
                        pairwise((prev_char if start < piece_start else " ") + piece),
                    )
                )
                random_bits = _random_cost_bits(end - start, sum(map(len, classes)))
                score = (
                    min(bigram_bits + self._prose_bits[piece[-1], " "], random_bits)
                    - format_bits
                    - automaton.ending(state)
                )
                if score >= min_bits and end - start >= _MIN_TOKEN:
                    yield start, end, score
                path_key = state, classes, start == 0
                if (
                    path_key not in best_paths
                    or random_bits - format_bits > best_paths[path_key][0]
                ):
                    best_paths[path_key] = random_bits - format_bits, (
                        start,
                        state,
                        classes,
                        format_bits,
                        bigram_bits,
                    )
            paths = [path for _, path in best_paths.values()]
            prev_char = piece[-1]


def generate_example_tokens(count: int = 300, seed: int = 0) -> dict[str, list[str]]:
    """Generate random tokens in the documented formats of well-known services. None is a real credential."""
    sample = random.Random(seed).choices
    return {
        kind: [prefix + "".join(sample(alphabet, k=length)) for _ in range(count)]
        for kind, (prefix, alphabet, length) in _KNOWN_FORMATS.items()
    }


def learn_formats(
    docs: DataFrame,
    labelled: Mapping[str, Iterable[str]] | None = None,
    max_examples: int = 300,
    text: str = "text",
) -> SecretFormats:
    """Learn secret formats from the rule matches in ``docs`` and from ``labelled`` credentials keyed by kind.

    ``labelled`` defaults to `generate_example_tokens`. A rule can match many formats, so its matches are grouped by
    character classes. Each group is trained on up to ``max_examples`` distinct tokens with the smallest hashes, and is
    skipped if it has fewer than 5. Tokens over 256 characters are split on ``+/.=``, keeping the parts within that
    limit. Character bigrams are counted over all texts. Null texts and empty tables contribute nothing.
    """
    stats_df = map_batches(
        docs.select(as_text(text)),
        _collect_training_stats,
        "kind string, classes string, value string, n long",
    )
    totals_df = materialize(
        stats_df.groupBy("kind", "classes", "value").agg(F.sum("n").alias("n"))
    )
    matches_df = totals_df.where("kind IS NOT NULL").withColumn(
        "draw", stable_fraction("value", seed=0)
    )
    # Safe to broadcast: one row per rule and set of character classes, so fewer than 520 rows.
    counts_df = F.broadcast(matches_df.groupBy("kind", "classes").count())
    # Downsample by hash to about twice max_examples, so no single task has to rank all tokens of a format.
    sampled_df = matches_df.join(counts_df, ["kind", "classes"]).where(
        F.col("draw") * F.col("count") < 2 * max_examples
    )

    examples = defaultdict(list)
    for kind, classes, _, value in sorted(
        sampled_df.select("kind", "classes", "draw", "value").collect()
    ):
        if len(examples[kind, classes]) < max_examples:
            examples[kind, classes].append(value)
    for kind, credentials in (
        generate_example_tokens() if labelled is None else labelled
    ).items():
        examples[kind, None] = [
            token for credential in credentials for token in _example_tokens(credential)
        ]
    training_sets = (
        (kind, tokens)
        for (kind, _), tokens in examples.items()
        if len(tokens) >= _MIN_EXAMPLES
    )
    bigram_counts = dict(totals_df.where("kind IS NULL").select("value", "n").collect())
    return SecretFormats(
        [(kind, FormatAutomaton(tokens)) for kind, tokens in training_sets],
        bigram_counts,
    )


def scan_secrets(
    docs: DataFrame, formats: SecretFormats, min_bits: float = 14.0, text: str = "text"
) -> DataFrame:
    """Scan each text in full and add ``secrets`` and ``redacted_text``, replacing existing columns with those names.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Secrets are sorted by start, then
    in `RULES` order. Matches of one rule are leftmost and non-overlapping, but matches of different rules may overlap.
    Candidates for learned formats are all runs of 6 or more letters, digits and ``_-+/.=``, plus their substrings
    delimited by ``+/.=``. A candidate that scores at least ``min_bits`` and is not covered by a rule's secret gets the
    kind ``format``, with its score in ``bits`` and the matching format's kind in ``like``. Null and empty texts have
    no secrets and are unchanged. Rows are scanned independently, including duplicates. Empty input gives empty output.

    ``match_start`` is the start of the full match: the keyword for an assignment, and ``start`` otherwise. Only
    the secret itself is redacted.
    """
    secret_type = "struct<kind: string, start: long, end: long, bits: double, like: string, match_start: long>"
    output_schema = f"secrets array<{secret_type}>, redacted_text string"
    kernel = partial(_scan, formats, min_bits)
    return with_computed_columns(
        docs, kernel, [as_text(text)], output_schema, if_null={"redacted_text": text}
    )


def _find_rule_matches(
    texts: pa.Array,
) -> Iterator[tuple[int, str, str, int, int, int]]:
    """Yield (row, kind, secret, secret start, secret end, match start) for each rule match.

    A vectorized regex search first narrows the batch to the few texts that contain a match.
    """
    for kind, (pattern, min_length) in RULES.items():
        regex = re.compile(pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in regex.finditer(texts[row].as_py()):
                if len(secret := match[regex.groups]) >= min_length:
                    yield row, kind, secret, *match.span(regex.groups), match.start()


def _collect_training_stats(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rule-matched tokens, followed by its character bigram counts with a null ``kind``."""
    schema = pa.struct(
        {
            "kind": pa.string(),
            "classes": pa.string(),
            "value": pa.string(),
            "n": pa.int64(),
        }
    )
    counts = np.zeros(2**16, np.int64)
    for batch in batches:
        for (texts,) in iter_slices(batch.columns):
            matches = {
                (kind, token)
                for _, kind, secret, *_ in _find_rule_matches(texts)
                for token in _example_tokens(secret)
            }
            rows = [(kind, _token_alphabet(token), token, 1) for kind, token in matches]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, schema))
            joined = b" ".join([b"", *to_utf8_bytes(texts), b" "]).translate(
                _TOKEN_BYTES
            )
            for offset in (0, 1):
                counts += np.bincount(
                    np.frombuffer(joined, ">u2", (len(joined) - 1) // 2, offset),
                    minlength=2**16,
                )
    bigrams = (
        (int(code).to_bytes(2, "big").decode(), counts[code])
        for code in np.flatnonzero(counts)
    )
    yield pa.RecordBatch.from_struct_array(
        pa.array(
            [(None, None, *entry) for entry in bigrams if entry[0] != "  "], schema
        )
    )


def _scan(formats: SecretFormats, min_bits: float, texts: pa.Array) -> dict:
    tokens = Words(texts, _TOKEN_BYTES)
    secrets = [[] for _ in range(len(texts))]
    # A text never has more code points than bytes, so its slice of this mask can be indexed by code point.
    rule_mask = np.zeros(len(tokens.raw), bool)
    for row, kind, _, start, end, match_start in _find_rule_matches(texts):
        secrets[row].append((kind, start, end, None, None, match_start))
        rule_mask[tokens.offsets[row] :][start:end] = True

    is_candidate = tokens.ends - tokens.starts >= _MIN_TOKEN
    offsets_by_token = defaultdict(list)
    for start, end in zip(
        tokens.starts[is_candidate].tolist(), tokens.ends[is_candidate].tolist()
    ):
        offsets_by_token[tokens.raw[start:end].decode()].append(start)
    matches = [
        (token_offset + start, end - start, score_and_kind)
        for token in offsets_by_token
        for start, end, *score_and_kind in formats.find(token, min_bits)
        for token_offset in offsets_by_token[token]
    ]
    starts = np.array([start for start, *_ in matches], np.int64)
    for row, start, (_, length, score_and_kind) in zip(
        tokens.text_at(starts), tokens.code_point_offsets(starts), matches
    ):
        if not rule_mask[tokens.offsets[row] + start :][:length].all():
            secrets[row].append(
                (LEARNED_KIND, start, start + length, *score_and_kind, start)
            )

    return {
        "secrets": [
            sorted(row_secrets, key=lambda secret: secret[1]) for row_secrets in secrets
        ],
        "redacted_text": [
            (
                replace_spans(
                    texts[row].as_py(),
                    (secret[1:3] for secret in row_secrets),
                    REDACTED,
                )
                if row_secrets
                else None
            )
            for row, row_secrets in enumerate(secrets)
        ],
    }


def _example_tokens(credential: str) -> list[str]:
    tokens = _TOKEN.findall(credential)
    split_tokens = (
        [token] if len(token) <= _MAX_EXAMPLE_LENGTH else _PIECE.findall(token)
        for token in tokens
    )
    return [
        part
        for parts in split_tokens
        for part in parts
        if _MIN_TOKEN <= len(part) <= _MAX_EXAMPLE_LENGTH
    ]


def _random_cost_bits(length: int, alphabet_size: int) -> float:
    """Return the cost in bits of a random string of ``length`` characters, including the end-of-string cost."""
    bits_per_char = math.log2(
        alphabet_size * _MEAN_RANDOM_LENGTH / (_MEAN_RANDOM_LENGTH - 1)
    )
    return length * bits_per_char + math.log2(_MEAN_RANDOM_LENGTH)


def _token_alphabet(token: str) -> str:
    """Return all characters in the character classes that the token uses."""
    return "".join(sorted(set(map(CLASS_OF.__getitem__, token))))
