"""Detect licenses using the Dice coefficient between the word bigrams of normalized text and license templates.

A license can span a whole document or a single line, so every document, paragraph, line and sentence is a candidate
passage. So is each run of paragraphs or lines whose bigrams mostly come from the short templates (e.g. a source file
header) or from a single full license text, which separates consecutive licenses.
Two sets can reach a coefficient of t only if each is at least t / (2 - t) times the size of the other. This size
filter limits each passage to a narrow range of the size-sorted templates and prunes most passages entirely.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import as_text, with_computed_columns
from starloom.llm.license_templates import common_templates
from starloom.llm.words import (
    ALPHANUMERIC_BYTES,
    Words,
    prefix_sums,
    sort_with_indices,
    build_translation_table,
)

_WORDS = build_translation_table(ALPHANUMERIC_BYTES)
_SLICE_BYTES = 2**20
# Lengths in bigrams. Run detection pools short templates and handles each full text separately. A template may be both.
_MAX_SHORT_LENGTH = 256
_MIN_FULL_TEXT_LENGTH = 64
# Matches copyright statements, which vary between copies of a license, and non-ASCII punctuation.
_IGNORED = r"(copyright[ \t]*(\(c\)|©|\d{4})|©[ \t]*\d{4})[^.\n]*|[\x{80}-\x{BF}\x{2000}-\x{206F}]"
# British spellings found in licenses, mapped to their American forms.
_SPELLINGS = {"authoris": "authoriz", "licenc": "licens", "organis": "organiz"}
_SENTENCE_ENDS = list(b".!?")


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    threshold: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Detect the licenses in each text, adding or replacing the ``licenses``, ``license`` and ``dice`` columns.

    ``templates`` holds (license, text) pairs and defaults to `common_templates`. A passage matches its most similar
    template if the Dice coefficient is at least ``threshold``, with ties broken by license name. Sentences may span
    lines, and a match that splits a sentence is dropped if the full sentence scores higher.
    ``licenses`` lists each license once by descending score, with the ``dice``, ``first_line`` and ``last_line`` of
    its best passage (the earliest on a tie). ``license`` and ``dice`` hold the top match, or null if there is none,
    as for null, empty or single-word text. Rows are scanned independently, including duplicates. Empty input yields
    no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    matcher = _Matcher(
        list(common_templates() if templates is None else templates), threshold
    )
    output_schema = "licenses array<struct<license: string, dice: double, first_line: long, last_line: long>>"
    scanned_df = with_computed_columns(
        docs, matcher.scan, [as_text(text)], output_schema, _SLICE_BYTES
    )
    return scanned_df.withColumns(
        {name: F.get("licenses", 0)[name] for name in ("license", "dice")}
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts, strip copyright statements and convert to American spelling, preserving line breaks."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _IGNORED, " ")
    if pc.any(pc.match_substring_regex(texts, "|".join(_SPELLINGS))).as_py():
        for british, american in _SPELLINGS.items():
            texts = pc.replace_substring(texts, british, american)
    return texts


class _Matcher:
    """Matches passages against template bigram sets sorted by size. Each bigram packs two word IDs into an integer."""

    def __init__(self, templates: list[tuple[str, str]], threshold: float):
        words = Words(
            normalize_texts(pa.array([text for _, text in templates], pa.string())),
            _WORDS,
        )
        word_ids, self._vocabulary = words.numbered()
        bigrams = _bigrams(word_ids, len(self._vocabulary)).tolist()
        bigram_sets = (
            frozenset(bigrams[start : max(start, end - 1)])
            for start, end in pairwise(words.bounds)
        )
        named_sets = {
            (name, bigram_set)
            for (name, _), bigram_set in zip(templates, bigram_sets)
            if bigram_set
        }
        self._templates = sorted(named_sets, key=lambda template: len(template[1]))
        self._sizes = np.array([len(bigram_set) for _, bigram_set in self._templates])
        self._known = pa.array(
            set().union(*(bigram_set for _, bigram_set in named_sets)), pa.int64()
        )
        short_bigrams = set().union(
            *(
                bigram_set
                for _, bigram_set in named_sets
                if len(bigram_set) <= _MAX_SHORT_LENGTH
            )
        )
        self._is_short = np.isin(self._known, list(short_bigrams))
        self._full_texts = [
            (name, np.flatnonzero(np.isin(self._known, list(bigram_set))))
            for name, bigram_set in named_sets
            if len(bigram_set) >= _MIN_FULL_TEXT_LENGTH
        ]
        self._threshold = threshold
        # Relax the bound slightly so that rounding errors cannot prune a template exactly at the threshold.
        self._size_ratio = threshold / (2 - threshold) * (1 - 1e-9)

    def scan(self, texts: pa.Array) -> dict:
        """Match every passage in ``texts`` against the templates that pass the size filter."""
        words = Words(normalize_texts(texts), _WORDS)
        word_ids, vocabulary = words.numbered()
        previous = _previous_occurrences(_bigrams(word_ids, len(vocabulary)))
        template_word_ids = (
            pc.index_in(vocabulary, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        bigrams = _bigrams(template_word_ids[word_ids], len(self._vocabulary))
        bigram_ids = pc.index_in(bigrams, self._known).fill_null(-1).to_numpy()
        is_known = bigram_ids >= 0
        hits = np.flatnonzero(is_known)
        bigram_ids = bigram_ids[is_known]
        line_ends = np.flatnonzero(np.frombuffer(words.raw, np.uint8) == ord("\n"))

        matches = []
        sentences, paragraphs, lines, *others = _find_passage_boundaries(
            words, line_ends, hits[self._is_short[bigram_ids]]
        )
        for bounds in (sentences, paragraphs, lines, *others):
            # Count distinct bigrams per passage, excluding those that cross a passage boundary.
            is_new = np.append(
                previous < np.repeat(bounds[:-1], np.diff(bounds))[:-1], False
            )
            is_new[bounds[1:] - 1] = False
            sizes = np.diff(prefix_sums(is_new)[bounds])
            overlap = np.diff(
                np.searchsorted(np.flatnonzero(is_new[:-1] & is_known), bounds)
            )
            lo = np.searchsorted(self._sizes, sizes * self._size_ratio, "left")
            hi = np.searchsorted(self._sizes, sizes / self._size_ratio, "right")
            for passage_idx in np.flatnonzero(
                (lo < hi) & (overlap >= sizes * self._size_ratio)
            ):
                first = bounds[passage_idx]
                last = bounds[passage_idx + 1] - 1
                dice, name = self._best(
                    set(bigrams[first:last].tolist()), lo[passage_idx], hi[passage_idx]
                )
                if dice >= self._threshold:
                    matches.append((-dice, name, first, last))

        for name, template_bigram_ids in self._full_texts:
            template_hits = hits[np.isin(bigram_ids, template_bigram_ids)]
            min_hits = len(template_bigram_ids) * self._size_ratio
            for text_idx in np.flatnonzero(
                np.diff(np.searchsorted(template_hits, words.bounds)) >= min_hits
            ):
                for bounds in (paragraphs, lines):
                    first, last = np.searchsorted(
                        bounds, words.bounds[text_idx : text_idx + 2]
                    )
                    matches += self._runs_of(
                        name, min_hits, bigrams, bounds[first : last + 1], template_hits
                    )

        licenses_by_text = [{} for _ in range(len(texts))]
        for neg_dice, name, first, last in sorted(
            _drop_partial_matches(matches, sentences)
        ):
            offsets = words.starts[[first, last]]
            lines = np.searchsorted(line_ends, offsets) - np.searchsorted(
                line_ends, words.offsets[words.text_at(offsets)]
            )
            licenses_by_text[words.text_at(offsets[0])].setdefault(
                name, (name, -neg_dice, *(lines + 1).tolist())
            )
        return {"licenses": [list(licenses.values()) for licenses in licenses_by_text]}

    def _runs_of(
        self,
        name: str,
        min_hits: float,
        bigrams: np.ndarray,
        bounds: np.ndarray,
        hits: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield the runs of passages in one text that match the license ``name``.

        ``hits`` holds the start positions of the license's bigrams. A run must contain at least ``min_hits`` of them.
        """
        bounds = np.concatenate(
            [bounds[:1], _find_template_transitions(bounds, hits), bounds[-1:]]
        )
        for run in np.flatnonzero(np.diff(np.searchsorted(hits, bounds)) >= min_hits):
            first, last = bounds[run], bounds[run + 1] - 1
            passage = set(bigrams[first:last].tolist())
            lo = np.searchsorted(self._sizes, len(passage) * self._size_ratio, "left")
            hi = np.searchsorted(self._sizes, len(passage) / self._size_ratio, "right")
            if lo < hi:
                dice, best_name = self._best(passage, lo, hi)
                if dice >= self._threshold and best_name == name:
                    yield -dice, name, first, last

    def _best(self, passage: set[int], lo: int, hi: int) -> tuple[float, str]:
        candidates = self._templates[lo:hi]
        scored = (
            (2 * len(passage & bigrams) / (len(passage) + len(bigrams)), name)
            for name, bigrams in candidates
        )
        return min(scored, key=lambda match: (-match[0], match[1]))


def _drop_partial_matches(
    matches: list[tuple], sentences: np.ndarray
) -> Iterator[tuple]:
    """Filter out matches that start or end in the middle of a higher-scoring sentence."""
    dice_by_span = {
        (first, last + 1): -neg_dice for neg_dice, _, first, last in matches
    }
    for neg_dice, name, first, last in matches:
        span = first, last + 1
        split_indices = [
            idx
            for idx, bound in zip(np.searchsorted(sentences, span), span)
            if sentences[idx] != bound
        ]
        if all(
            dice_by_span.get((sentences[idx - 1], sentences[idx]), 0) <= -neg_dice
            for idx in split_indices
        ):
            yield neg_dice, name, first, last


def _bigrams(word_ids: np.ndarray, max_id: int) -> np.ndarray:
    return word_ids[:-1].astype(np.int64) * (max_id + 1) + word_ids[1:]


def _previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    sorted_values, indices = sort_with_indices(values)
    previous = np.full(len(values), -1)
    duplicates = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    previous[indices[duplicates + 1]] = indices[duplicates]
    return previous


def _find_passage_boundaries(
    words: Words, line_ends: np.ndarray, hits: np.ndarray
) -> list[np.ndarray]:
    """Return the boundary word indices for each passage type. ``hits`` holds the start positions of template bigrams.

    A line without words ends a paragraph. A sentence ends at a paragraph boundary, or at a word followed by one of
    ``.!?`` and at least one more separator. The passage types are, in order: sentences, paragraphs, lines, whole
    texts, sentences split at line breaks, paragraph runs and line runs.
    """

    def merge_bounds(*bounds: np.ndarray) -> np.ndarray:
        sorted_bounds = np.sort(np.concatenate([words.bounds, *bounds]))
        return sorted_bounds[np.diff(sorted_bounds, prepend=-1) > 0]

    breaks = np.searchsorted(words.starts, line_ends)
    paragraphs = merge_bounds(breaks[1:][breaks[1:] == breaks[:-1]])
    lines = merge_bounds(breaks)
    end_words = np.flatnonzero(
        np.isin(np.frombuffer(words.raw, np.uint8)[words.ends[:-1]], _SENTENCE_ENDS)
    )
    sentences = merge_bounds(
        paragraphs,
        end_words[words.starts[end_words + 1] > words.ends[end_words] + 1] + 1,
    )
    runs = (
        merge_bounds(_find_template_transitions(bounds, hits))
        for bounds in (paragraphs, lines)
    )
    return [
        sentences,
        paragraphs,
        lines,
        merge_bounds(),
        merge_bounds(lines, sentences),
        *runs,
    ]


def _find_template_transitions(bounds: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Return the boundaries between a passage with at least 50% template bigrams and one with less."""
    overlap = np.searchsorted(hits, bounds[1:] - 1) - np.searchsorted(hits, bounds[:-1])
    is_template_like = 2 * overlap >= np.diff(bounds) - 1
    return bounds[1:-1][is_template_like[1:] != is_template_like[:-1]]
