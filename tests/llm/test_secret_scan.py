"""Test secret scanning and grammar inference. All credentials here are randomly generated or fake."""

import hashlib
import math
import random
import re
import string

import pytest

from starloom.llm.automata import FormatAutomaton
from starloom.llm.queries import document_secrets
from starloom.llm.secret_scan import (
    learn_formats,
    generate_example_tokens,
    scan_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def generate_fake_secrets(
    seed, count, prefix="acme_", characters=string.ascii_uppercase + "234567", length=24
):
    rng = random.Random(seed)
    return [prefix + "".join(rng.choices(characters, k=length)) for _ in range(count)]


def find_rule_spans(text):
    """Return the spans matched by the regex rules, applying minimum lengths only after matching."""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def formats(spark):
    weak_secrets = [generate_text(seed, 6).replace(" ", "") for seed in range(40)]
    texts = [
        f"{generate_text(i, 200)} token = '{secret}'"
        for i, secret in enumerate(generate_fake_secrets(1, 120) + weak_secrets)
    ]
    return learn_formats(make_documents(spark, texts))


def test_state_merging_preserves_prefix_and_collapses_random_suffix_into_loop():
    automaton = FormatAutomaton(generate_fake_secrets(1, 300))
    assert len(automaton) == len("acme_") + 1
    for unseen_secret in generate_fake_secrets(2, 20):
        assert automaton.bits(unseen_secret) == pytest.approx(24 * 5 + 6, abs=4)
        assert (
            automaton.bits(unseen_secret.replace("acme", "ecma"))
            > automaton.bits(unseen_secret) + 20
        )
        assert automaton.bits(unseen_secret.lower()) == math.inf


def test_format_probabilities_sum_to_approximately_one():
    automaton = FormatAutomaton([f"k{number:02}" for number in range(100)] * 5)
    assert (
        0.95 < sum(2 ** -automaton.bits(f"k{number:02}") for number in range(100)) <= 1
    )


def test_detects_unseen_credentials_without_keyword(spark, formats):
    examples = generate_example_tokens(40, seed=9) | {
        "assign": generate_fake_secrets(3, 40)
    }
    kinds, secrets = zip(
        *((kind, secret) for kind in examples for secret in examples[kind])
    )
    scanned_df = scan_secrets(
        make_documents(spark, (f"né 🙂 ({secret})." for secret in secrets)), formats
    )
    for kind, secret, (spans, redacted_text) in zip(
        kinds, secrets, collect_by_doc_id(scanned_df, "secrets", "redacted_text")
    ):
        assert [(*span[:3], span.like) for span in spans] == [
            ("format", 6, 6 + len(secret), kind)
        ]
        assert redacted_text == "né 🙂 ([REDACTED])."


def test_ignores_long_words_numbers_and_unrelated_random_tokens(spark, formats):
    tokens = [generate_text(seed, 8).replace(" ", "") for seed in range(100, 300)]
    tokens += generate_fake_secrets(
        4, 200, "", string.digits, 20
    ) + generate_fake_secrets(5, 200, "", string.ascii_letters + string.digits, 40)
    tokens += [
        "Donaudampfschifffahrtsgesellschaft",
        "a-long-hyphenated-phrase",
        "MAXIMUM_RETRY_COUNT",
        "_" * 80,
    ]
    assert collect_by_doc_id(
        scan_secrets(make_documents(spark, [" ".join(tokens)]), formats), "secrets"
    ) == [[]]


def test_redacts_overlapping_secrets_once_and_preserves_clean_texts(spark, formats):
    texts = [f'é Token: "{"0a" * 16}", passwd=hunter22 end', None, "", "token = short"]
    rows = collect_by_doc_id(
        scan_secrets(make_documents(spark, texts), formats), "secrets", "redacted_text"
    )
    assert [span[:3] for span in rows[0][0]] == [
        ("assign", 10, 42),
        ("hex", 10, 42),
        ("assign", 52, 60),
    ]
    assert [text for _, text in rows] == [
        'é Token: "[REDACTED]", passwd=[REDACTED] end',
        *texts[1:],
    ]


def test_query_matches_reference_regex_rules(spark, tmp_path):
    rng = random.Random(6)
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "Secret",
        "ſecret",
        "toKen",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "é🙂",
    ]
    fragments += [
        "AKIA",
        "AKIA" + "Z9" * 7,
        "Q",
        "0123456789ab",
        "0123456789a",
        "abc",
        "x.y/z+",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += ["secret=token:abcdefg", *EDGE_CASE_TEXTS]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_doc_id(
        document_secrets(spark, str(tmp_path)),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    )
    for text, (*counts, digest, spans) in zip(texts, actual, strict=True):
        expected = [":".join(map(str, span)) for span in find_rule_spans(text or "")]
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("format")
        ] == expected
    assert all(sum(row[column] for row in actual) > 20 for column in range(3))


def test_query_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [
        f'é token = "{"0a" * 12}"',
        "0" * 24 + "api_key=hunter22",
        "AKIA" + "Z" * 16 + "TOKEN:hunter22",
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        "assign:2:35,hex:11:35",
        "hex:0:25,assign:24:40",
        "access:0:25,assign:20:34",
    ]
    digests = collect_by_doc_id(document_secrets(spark, str(tmp_path)), "base_sha256")
    assert digests == [hashlib.sha256(spans.encode()).hexdigest() for spans in expected]


def test_redaction_is_idempotent(spark, formats):
    scanned_df = scan_secrets(
        make_documents(spark, ["token = abcdef1 ends", "nothing to hide", None]),
        formats,
    )
    rescanned_df = scan_secrets(scanned_df, formats, text="redacted_text")
    assert collect_by_doc_id(rescanned_df, "redacted_text") == [
        "token = [REDACTED] ends",
        "nothing to hide",
        None,
    ]


@pytest.mark.parametrize(
    ("prefix", "characters", "length", "padding"),
    [
        ("zq_X", string.digits, 2, ""),
        ("pin_", string.digits, 8, ""),
        ("ab.", string.ascii_uppercase + string.digits, 24, ""),
        ("k8s/", string.ascii_letters + string.digits + "+/", 42, "=="),
    ],
)
def test_learns_and_fully_redacts_short_and_punctuated_formats(
    spark, prefix, characters, length, padding
):
    training_secrets = generate_fake_secrets(1, 600, prefix, characters, length)
    learned_formats = learn_formats(
        make_documents(
            spark,
            [
                f"{generate_text(i, 50)} token={secret}{padding}"
                for i, secret in enumerate(training_secrets)
            ],
        )
    )
    template = generate_text(7, 50) + " {0} or {0}. Ordinary example.org/wording stays."
    texts = [
        template.format(secret + padding)
        for secret in generate_fake_secrets(2, 20, prefix, characters, length)
    ]
    assert (
        collect_by_doc_id(
            scan_secrets(make_documents(spark, texts), learned_formats), "redacted_text"
        )
        == [template.format("[REDACTED]")] * 20
    )


def test_detects_credentials_between_delimiters_in_tokens_of_any_length(spark, formats):
    templates = [
        "It is {}.",
        "https://example.org/{}/a.txt",
        "key={}",
        "a/" * 5000 + "{}" + "/b" * 5000,
    ]
    scanned_df = scan_secrets(
        make_documents(
            spark,
            [template.format(*generate_fake_secrets(3, 1)) for template in templates],
        ),
        formats,
    )
    assert collect_by_doc_id(scanned_df, "redacted_text") == [
        template.format("[REDACTED]") for template in templates
    ]
