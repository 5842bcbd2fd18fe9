"""Tokenizer tests. All texts in this module are synthetic."""

import os
import pickle
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadrisk.llm.tokens import load_tokenizer

SPECIAL_TOKENS = ["<turn>", "</turn>"]
TEXT_FRAGMENTS = [
    *SPECIAL_TOKENS,
    "<|endoftext|>",
    " ",
    "\n",
    "\t",
    " ",
    "\0",
    "'s",
    "the",
    "42",
    "?!",
    "é",
    "я",
    "語",
    "🙂",
]


def load_test_tokenizer(filename):
    return load_tokenizer(Path(os.environ["TOKENIZER_DIR"], filename), SPECIAL_TOKENS)


@pytest.fixture(scope="module")
def ranks():
    return pickle.loads(pickle.dumps(load_test_tokenizer("byte_bpe_50k.tiktoken")))


@pytest.fixture(scope="module")
def saved():
    return load_test_tokenizer("byte_bpe_50k.json")


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join))
def test_tiktoken_and_json_formats_produce_same_tokens_and_spans(ranks, saved, text):
    (ids, spans), (expected_ids, expected_spans) = ranks.encode(text), saved.encode(
        text
    )
    assert ids.tolist() == expected_ids.tolist()
    assert spans.tolist() == expected_spans.tolist()
    assert ranks.decode(ids) == saved.decode(ids) == text


@pytest.mark.parametrize("run", [" ", "\n", "a", "7", "-"])
def test_over_a_million_repeated_characters_round_trip(ranks, run):
    text = run * 1_200_000 + "x"
    ids, spans = ranks.encode(text)
    assert ranks.decode(ids) == text
    assert spans[-1, 1] == len(text)


def test_multilingual_spans_use_character_offsets():
    tokenizer = load_test_tokenizer("byte_bpe_multi_50k.tiktoken")
    text = "<turn>это дом</turn>"
    ids, spans = tokenizer.encode(text)
    assert [text[start:end] for start, end in spans] == [
        tokenizer.decode(token) for token in ids[:, None]
    ]
