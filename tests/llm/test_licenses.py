"""Test license scanning on handwritten cases and against a brute-force reference implementation."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from starloom.llm.license_templates import common_templates, read_templates
from starloom.llm.licenses import scan_licenses
from starloom.llm.queries import document_licenses, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
)


def get_longest_template(license_id):
    return max(
        (text for spdx_id, text in common_templates() if spdx_id == license_id), key=len
    )


def scan_licenses_reference(text, templates, threshold):
    def extract_bigrams(passage):
        return set(pairwise(re.findall(r"\w+", passage)))

    def score_passages(separator):
        start = 0
        for passage in re.split(separator, text):
            passage_bigrams, end = extract_bigrams(passage), start + len(
                re.findall(r"\w+", passage)
            )
            neg_dice, name = min(
                (
                    -2
                    * len(passage_bigrams & bigrams)
                    / (len(passage_bigrams) + len(bigrams)),
                    name,
                )
                for name, bigrams in template_bigrams
            )
            yield start, end, -neg_dice, name
            start = end

    best_scores = {}
    template_bigrams = [
        (name, extract_bigrams(template)) for name, template in templates
    ]
    sentences = list(score_passages(r"\n\W*\n|(?<=\w)\.\W"))
    other_passages = [
        passage
        for separator in (r"\Z", r"\n\W*\n", r"\n", r"\n|(?<=\w)\.\W")
        for passage in score_passages(separator)
    ]
    for start, end, dice, name in sentences + other_passages:
        is_fragment = any(
            sentence_dice > dice and (lo < start < hi or lo < end < hi)
            for lo, hi, sentence_dice, _ in sentences
        )
        if dice >= threshold and not is_fragment:
            best_scores[name] = max(best_scores.get(name, 0), dice)
    return sorted(best_scores.items(), key=lambda item: (-item[1], item[0]))


def test_size_pruning_preserves_all_matches(spark):
    rng = random.Random(4)

    def make_random_text(n_words, separators):
        return "".join(
            rng.choice("abcd") + rng.choice(separators) for _ in range(n_words)
        )

    templates = [
        (f"licence {i % 20}", make_random_text(rng.randint(2, 25), " "))
        for i in range(30)
    ]
    texts = [
        make_random_text(
            rng.randint(0, 40), [*" " * 12, ". ", ".", "\n", "\n\n", "\n - \n"]
        )
        for _ in range(300)
    ]
    for threshold in (0.6, 0.8, 1.0):
        actual = collect_by_doc_id(
            scan_licenses(make_documents(spark, texts), templates, threshold),
            "licenses",
        )
        assert [[match[:2] for match in matches] for matches in actual] == [
            scan_licenses_reference(text, templates, threshold) for text in texts
        ]
        assert any(actual) and not all(actual)


def test_detects_notices_by_line_and_by_sentence(spark):
    texts = [
        f"{generate_text(1, 30_000)}\nReleased under the MIT Licence.\n{generate_text(2, 50)}",
        f"{generate_text(3, 40)}. LICENSED UNDER CC BY–NC 4.0! {generate_text(4, 40)}",
        "# SPDX-License-Identifier: Apache-2.0\n\nCopyright (c) 2020 Some Body. All rights reserved.",
        "This work is licensed under the GNU General Public License, version 2.",
        "The licence of my dog was released under the table at the MIT.",
    ]
    assert [
        list(map(tuple, matches))
        for matches in collect_by_doc_id(
            scan_licenses(make_documents(spark, texts)), "licenses"
        )
    ] == [
        [("MIT", 1, 2, 2)],
        [("CC-BY-NC-4.0", 1, 1, 1)],
        [("Apache-2.0", 1, 1, 1), ("LicenseRef-All-Rights-Reserved", 1, 3, 3)],
        [("GPL-2.0", 1, 1, 1)],
        [],
    ]


def test_matches_full_notice_regardless_of_line_wrapping(spark):
    notices = {
        "MIT": "Released under the MIT License.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    }
    texts, expected = [], []
    for name, notice in notices.items():
        for space in re.finditer(" ", notice):
            texts.append(
                f"{generate_text(1, 40)}. {notice[: space.start()]}\n{notice[space.end() :]} {generate_text(2, 40)}"
            )
            expected.append([(name, 1, 1, 2)])
    assert (
        collect_by_doc_id(scan_licenses(make_documents(spark, texts)), "licenses")
        == expected
    )


def test_reworded_license_matches_closest_template(spark):
    texts = [
        "Copyright 2019 Some Body\n\n"
        + get_longest_template(name).replace("the copyright holder", "“Acme”").upper()
        for name in ("BSD-2-Clause", "BSD-3-Clause")
    ]
    names, dice_scores = zip(
        *collect_by_doc_id(
            scan_licenses(make_documents(spark, texts)), "license", "dice"
        )
    )
    assert names == ("BSD-2-Clause", "BSD-3-Clause") and all(
        0.95 < dice < 1 for dice in dice_scores
    )


@pytest.mark.parametrize("gap", ["\n", "\n\n"])
def test_detects_multi_paragraph_license_in_longer_file(spark, gap):
    texts, expected = [], []
    for name in ("BSD-2-Clause", "BSD-3-Clause", "MIT"):
        paragraphs = re.split(r"(?<=[a-z][.:]) ", get_longest_template(name))
        header = "\n#\n".join(
            textwrap.indent(textwrap.fill(paragraph), "# ") for paragraph in paragraphs
        )
        texts.append(gap.join([generate_text(1, 90), header, generate_text(2, 400)]))
        expected.append([(name, 1, 1 + len(gap), 1 + len(gap) + header.count("\n"))])
    assert (
        collect_by_doc_id(
            scan_licenses(make_documents(spark, texts).coalesce(1)), "licenses"
        )
        == expected
    )


def test_query_detects_standalone_embedded_and_concatenated_licenses(spark, tmp_path):
    names = [
        "Apache-2.0",
        "CC-BY-3.0",
        "CC-BY-SA-3.0",
        "CC-BY-SA-4.0",
        "CC0-1.0",
        "GFDL-1.3",
        "GPL-2.0",
        "GPL-3.0",
    ]
    names += ["ISC", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense"]
    texts, expected = [], []
    for name in names:
        # Strip the appendix, since its sample header alone would identify the license.
        terms = re.split(
            r"END OF TERMS AND CONDITIONS|\nExhibit A - ", get_longest_template(name)
        )[0]
        assert len(terms.split()) > 100
        texts += [
            terms,
            f"{generate_text(1, 3000)}\n\n{terms}\n\n{generate_text(2, 3000)}",
            f"{get_longest_template('MIT')}\n\n{terms}",
        ]
        expected += [{name}, {name}, {name, "MIT"}]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_doc_id(document_licenses(spark, str(tmp_path)), "licenses")
    assert [{match.license for match in matches} for matches in actual] == expected


def test_unrelated_line_does_not_split_license_match(spark):
    paragraphs = re.split(r"(?<=[a-z][.:]) ", get_longest_template("MIT"))
    paragraphs[2] += f"\n{generate_text(3, 8)}"
    result = scan_licenses(
        make_documents(spark, ["\n\n".join([*paragraphs, generate_text(4, 400)])])
    ).first()
    assert result.license == "MIT" and 0.95 < result.dice < 1


def test_edge_case_texts_and_empty_templates_match_no_license(odd_docs):
    for templates in (None, [], [("one word", "text"), ("none", "")]):
        actual = collect_by_doc_id(
            scan_licenses(odd_docs, templates), "license", "dice", "licenses"
        )
        assert actual == [(None, None, [])] * len(EDGE_CASE_TEXTS)


def test_reads_templates_from_directory_and_breaks_ties_by_name(spark, tmp_path):
    for name in ("Second", "First"):
        (tmp_path / f"{name}.txt").write_text("Do as you please")
    result_df = scan_licenses(
        make_documents(spark, ["do as you please", None]), read_templates(str(tmp_path))
    )
    assert collect_by_doc_id(result_df, "license") == ["First", None]


def test_query_detects_corpus_notices_without_false_positives(spark, medium_data):
    texts = collect_by_doc_id(read_table(spark, medium_data, "documents"), "text")
    has_notice = [
        bool(re.search("(?i)(licensed|released) under|all rights reserved", text))
        for text in texts
    ]
    assert (
        any(has_notice)
        and list(
            map(
                bool,
                collect_by_doc_id(document_licenses(spark, medium_data), "license"),
            )
        )
        == has_notice
    )
