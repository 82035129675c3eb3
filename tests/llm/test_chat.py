"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.chat import (
    TURN_END,
    TURN_START,
    ChatTemplate,
    format_conversations,
    decode_conversations,
)
from starloom.llm.chat_audit import audit_conversations
from starloom.llm.queries import MERGE_RANKS
from starloom.llm.vocabularies import read_merge_ranks, tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import get_physical_plan, collect_sorted_rows, table

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    TURN_START,
    TURN_END,
    "<|endoftext|>",
    "<",
    "|",
    "\\",
    "\n",
    " ",
    "%",
    "%0A",
    "assistant",
    "é🙂",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


@pytest.fixture(scope="module")
def ranks():
    return read_merge_ranks(tokenizer_file(MERGE_RANKS))


@pytest.fixture(scope="module")
def template(ranks):
    return ChatTemplate(ranks)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_template_layout_and_loss_mask(template, ranks):
    turns = [("user", "Hi"), ("assistant", "Hello there")]
    ids, mask = template.assemble(turns)
    assert (
        template.render(ids)
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello there<|im_end|>\n"
    )
    assert ids[mask].tolist() == [ranks[b"Hello"], ranks[b" there"]]
    ids, mask = ChatTemplate(ranks, learn_turn_end=True).assemble(turns)
    assert ids[mask].tolist() == [ranks[b"Hello"], ranks[b" there"], template.end_id]


@settings(deadline=None, database=None, max_examples=300)
@given(
    turns=st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT),
        min_size=1,
        max_size=4,
    )
)
def test_content_round_trips_without_special_token_injection(template, turns):
    ids, mask = template.assemble(turns)
    assert (
        np.count_nonzero(ids >= template.start_id - 1)
        == template.render(ids).count("<|")
        == 2 * len(turns)
    )
    assert template.read_turns(ids) == turns
    assert template.read_loss_text(ids, mask) == "".join(
        text for role, text in turns if role == "assistant"
    )


@pytest.mark.parametrize("character", [" ", "a"])
def test_encodes_long_single_character_run(template, character):
    turns = [("user", f"before {character * 1_200_000} after")]
    assert template.read_turns(template.assemble(turns)[0]) == turns


def test_handles_nulls_ties_duplicates_and_extra_columns(spark, template):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        *[(1, 5, "user", "a")] * 2,
        (1, -2, None, None),
    ]
    rows += [(None, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    turns = table(spark, SCHEMA, rows).selectExpr(
        "*", "'x' AS part", "'x' AS n_parts", "'x' AS ids", "'x' AS turns"
    )
    decoded = decode_conversations(format_conversations(turns, template), template)
    assert collect_sorted_rows(
        decoded, "conv_id", "part", "n_parts", "turns", "loss_text"
    ) == [
        (
            None,
            0,
            1,
            [("assistant", text or "") for text in EDGE_CASE_TEXTS],
            "".join(filter(None, EDGE_CASE_TEXTS)),
        ),
        (
            1,
            0,
            1,
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
            "",
        ),
    ]


def test_splits_long_conversations_into_bounded_parts_without_changing_result(
    scattered, template
):
    roles = ["user", "assistant"]
    conversations = {
        conv_id: [(roles[i % 2], f"<|{i}") for i in range(num_turns)]
        for conv_id, num_turns in [(None, 31), (1, 10), (2, 100)]
    }
    conversations[3] = [("assistant", "again")] * 25
    rows = [
        (conv_id, 0 if conv_id == 3 else i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    formatted = format_conversations(
        table(scattered, SCHEMA, rows[::-1]), template, turns_per_part=10
    )

    parts = collect_sorted_rows(formatted, "conv_id", "part", "n_parts", "ids")
    assert [part[:3] for part in parts] == [
        (conv_id, i, num_parts)
        for conv_id, num_parts in zip(conversations, (4, 1, 10, 3))
        for i in range(num_parts)
    ]
    assert max(ids.count(template.start_id) for *_, ids in parts) == 10

    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        rendered = template.render(template.assemble(turns)[0])
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
                len(rendered),
            )
        )
    assert collect_sorted_rows(audit_conversations(formatted, template)) == expected


def test_plan_encodes_and_decodes_only_once(spark, template):
    formatted = format_conversations(
        table(spark, SCHEMA, [(1, 0, "user", "Hi")]), template
    )
    assert (
        get_physical_plan(decode_conversations(formatted, template)).count("compute(")
        == 2
    )


def test_empty_input_returns_no_conversations(spark, template):
    assert (
        audit_conversations(
            format_conversations(table(spark, SCHEMA, []), template), template
        ).collect()
        == []
    )
