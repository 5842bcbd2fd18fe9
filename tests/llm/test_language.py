import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from roadrisk.llm import language, queries
from roadrisk.llm.language import (
    fit_language_model,
    identify_languages,
    keep_identified,
)
from tests.frames import make_df, collect_dicts, read_stored_rows, collect_tuples
from tests.llm.texts import DOCUMENTS_SCHEMA, random_text, with_conflicting_columns

LABELLED_SCHEMA = "lang string, text string"
ALPHABETS = {"aa": "aeiklmnä", "bb": "ourstvé"}


def reference_code_length(training, text, order):
    """Compute the PPM code length in bits (escape method C with exclusion), one byte at a time."""
    context_counts = defaultdict(Counter)
    for padded in (b" " * order + sample.encode() for sample in training):
        for pos in range(order, len(padded)):
            for length in range(order + 1):
                context_counts[padded[pos - length : pos]][padded[pos]] += 1
    bits, padded = 0, b" " * order + text.encode()
    for pos in range(order, len(padded)):
        excluded = set()
        for byte_counts in filter(
            None,
            (
                context_counts[padded[pos - length : pos]]
                for length in range(order, -1, -1)
            ),
        ):
            total = sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            bits -= math.log2(byte_counts.get(padded[pos], len(byte_counts)) / total)
            if padded[pos] in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [
        (lang, random_text(rng, rng.randint(1, 40), letters))
        for lang, letters in ALPHABETS.items()
        for _ in range(20)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(
        make_df(
            spark, LABELLED_SCHEMA, [*training, (None, "zzz"), ("cc", None), ("dd", "")]
        )
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_are_exact_across_blocks(spark, training, order, monkeypatch):
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, training), order)
    texts = [
        "",
        "a",
        "kä",
        training[3][1],
        "mixed ourst aeikl 中文 \0",
        "",
        "é" * 9,
        training[-1][1][::-1],
    ]
    expected = [
        [
            reference_code_length(
                [sample for label, sample in training if label == lang], text, order
            )
            for lang in ALPHABETS
        ]
        for text in texts
    ]
    monkeypatch.setattr(language, "_BLOCK_BYTES", 5)
    assert model.code_lengths(pa.array(["skipped", *texts])[1:]) == pytest.approx(
        np.array(expected)
    )


def test_pruned_model_distinguishes_languages(spark, training):
    model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, training), model_grams=300
    )
    assert sum(len(tree.levels[-1].grams) for tree in model.trees.values()) == 300
    assert model.code_lengths(pa.array(["mika lane", "vous trou"])).argmin(
        axis=1
    ).tolist() == [0, 1]


def test_held_out_accuracy_on_stored_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] if row["text"] else "und"
        for row in read_stored_rows(data_dir, "documents")
    }
    rows = collect_dicts(queries.document_languages(spark, data_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        and 0 <= row["score"] <= 1
        for row in rows
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and labels[row["doc_id"]]
    ]
    assert np.mean(is_correct) > 0.98


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    mostly_bb_text = f"{random_text(rng, 50_000, ALPHABETS['aa'])} {random_text(rng, 400_000, ALPHABETS['bb'])}"
    docs = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, "mika lane"),
        (4, "mika lane"),
        (None, "vous trou"),
        (5, mostly_bb_text),
    ]
    df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*docs, (6, "中文 текст")]),
        "lang_pred",
        "score",
        "of",
    )
    assert list(model.trees) == ["aa", "bb"]
    predictions = collect_tuples(
        identify_languages(df, model), "doc_id", "lang_pred", "score"
    )
    assert [
        (doc_id, lang, round(score, 2)) for doc_id, lang, score in predictions[:-1]
    ] == [
        *[(1, "und", 0), (2, "und", 0), (3, "und", 0)],
        *[(4, "aa", 1), (4, "aa", 1), (None, "bb", 1), (5, "bb", 1)],
    ]
    assert collect_tuples(keep_identified(df, model)) == collect_tuples(df)[3:-1]
    assert identify_languages(make_df(spark, DOCUMENTS_SCHEMA, []), model).isEmpty()


def test_breaks_ties_alphabetically(spark):
    model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, [("z", "same"), ("b", "same")])
    )
    assert collect_tuples(
        identify_languages(make_df(spark, DOCUMENTS_SCHEMA, [(1, "same")]), model),
        "lang_pred",
        "score",
    ) == [("b", 0.5)]


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, []))
    df = make_df(spark, DOCUMENTS_SCHEMA, [(1, "text"), (2, "42")])
    assert collect_tuples(identify_languages(df, model)) == [
        (1, "und", 0, None),
        (2, "und", 0, None),
    ]
    assert collect_tuples(keep_identified(df, model)) == [(1, "text")]
