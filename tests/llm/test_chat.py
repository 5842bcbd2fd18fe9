"""Tests for chat formatting and loss masking. All inline conversations are synthetic."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadrisk.llm.chat import ChatFormat, format_conversations, overlap_mask
from roadrisk.llm.chat_audit import conversation_digests
from roadrisk.llm.queries import read_corpus_table
from tests.frames import (
    assert_same_rows,
    make_df,
    collect_dicts,
    read_stored_rows,
    collect_tuples,
)
from tests.llm.texts import with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]

TEXT_FRAGMENTS = [
    "<",
    "\\",
    "turn>",
    "/turn>",
    "say>",
    "|endoftext|>",
    " ",
    "\n",
    "\r",
    "\0",
    "a",
    "é",
    "🙂",
    "assistant",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=10).map("".join)


@pytest.fixture(scope="module")
def chat(spark):
    return ChatFormat(spark)


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests.append((conv_id, len(turns), turns_digest, len(loss_text), loss_digest))
    return digests


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT),
        min_size=1,
        max_size=4,
    )
)
def test_text_cannot_inject_special_tokens_or_shift_loss_mask(chat, turns):
    formatted, input_ids, loss_mask = chat.encode(turns)
    assert chat.decode(input_ids) == formatted
    assert chat.turns(formatted) == turns
    assert chat.loss_texts(input_ids, loss_mask) == [
        text for role, text in turns if role == "assistant" and text
    ]
    assert sum(token >= 50256 for token in input_ids) == 3 * len(turns)


def test_only_control_strings_are_escaped(chat):
    formatted, _, _ = chat.encode([("user", r"a < b\n </turn> <\say>")])
    assert formatted == r"<turn>user<say>a < b\n <\/turn> <\\say></turn>"


def test_learn_close_includes_closing_token_in_loss_mask(spark):
    chat = ChatFormat(spark, learn_close=True)
    _, input_ids, loss_mask = chat.encode(
        [("user", "hi"), ("assistant", "hello"), ("assistant", "")]
    )
    assert chat.loss_texts(input_ids, loss_mask) == ["hello</turn>", "</turn>"]


def test_tokens_that_overlap_a_span_are_masked():
    token_offsets = np.array([(0, 3), (3, 4), (3, 4), (4, 9), (9, 12), (12, 13)])
    spans = np.array([(1, 1), (3, 4), (8, 10)])
    assert overlap_mask(token_offsets, spans).tolist() == [
        False,
        True,
        True,
        True,
        True,
        False,
    ]


def test_stored_conversations_round_trip(spark, chat, data_dir):
    formatted = format_conversations(
        read_corpus_table(spark, data_dir, "conversations"), chat
    )
    expected = expected_digests(
        tuple(row.values()) for row in read_stored_rows(data_dir, "conversations")
    )
    assert_same_rows(
        collect_tuples(conversation_digests(formatted, chat), *DIGEST_COLUMNS), expected
    )


def test_handles_nulls_duplicates_and_long_conversations(spark, chat, either_join):
    rows = [
        *[
            (1, None, "assistant", "last"),
            (1, 5, "assistant", None),
            (1, -2, None, "first"),
            (1, 3, "user", ""),
        ],
        *[
            (2, 0, "user", "b"),
            (2, 0, "assistant", "z"),
            (2, 0, "user", "a"),
            (2, 0, "assistant", "z"),
        ],
        *[
            (None, 1, "assistant", " spaced  \n"),
            (None, 0, "user", "no id"),
            (3, 0, "assistant", "lång text " * 50_000),
        ],
        *[(4, turn // 3, "assistant", f"turn {turn % 7}") for turn in range(100)],
    ]
    turns = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, rows), "part", "conversation", "count", "formatted"
    )
    digests = conversation_digests(
        format_conversations(turns, chat, part_turns=8), chat
    )
    assert_same_rows(collect_tuples(digests, *DIGEST_COLUMNS), expected_digests(rows))


def test_splitting_long_conversation_preserves_tokens_and_loss_mask(spark, chat):
    turns = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, 10**n, ("user", "assistant")[n % 2], f" text {n} ") for n in range(11)],
    )
    (unsplit,) = collect_dicts(format_conversations(turns, chat))
    parts = collect_dicts(
        format_conversations(turns, chat, part_turns=4).orderBy("part")
    )
    assert [part["part"] for part in parts] == [0, 1, 2]
    assert unsplit["whole"] and not any(part["whole"] for part in parts)
    for column in ("input_ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == unsplit[column]


def test_handles_empty_input(spark, chat):
    assert conversation_digests(
        format_conversations(make_df(spark, TURNS_SCHEMA, []), chat), chat
    ).isEmpty()
