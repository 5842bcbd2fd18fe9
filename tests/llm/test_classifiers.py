"""Tests for the quality and toxicity classifiers.

The low-quality text and the toxic terms (words starting with zq or xw) are synthetic.
"""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadrisk.llm import queries
from roadrisk.llm.learning import fit_lasso_logistic, sample_labelled_texts, sigmoid
from roadrisk.llm.quality import fit_quality_rules, score_quality, with_statistics
from roadrisk.llm.toxicity import fit_toxicity_model, maximal_segments, score_toxicity
from tests.frames import make_df, collect_dicts, read_stored_rows, collect_tuples
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    physical_plan,
    random_text,
    with_conflicting_columns,
    random_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
CLASSIFIERS = [(fit_quality_rules, score_quality), (fit_toxicity_model, score_toxicity)]
VOCABULARY = random_words(random.Random(0), 400)


def sample_vocabulary_text(rng, num_words):
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def make_labelled_docs(spark, pairs):
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(n, text) for n, (text, _) in enumerate(pairs)]
    )
    return docs, make_df(
        spark, LABELS_SCHEMA, [(n, label, label) for n, (_, label) in enumerate(pairs)]
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    """Fit a model on texts that are labelled low quality only if they are both uppercase and contain digits."""
    rng, pairs = random.Random(1), []
    for n in range(400):
        is_uppercase, has_digits = n % 2, n // 2 % 2
        text = random_text(rng, 40) + f" {n}" * 40 * has_digits
        pairs.append(
            (
                text.upper() if is_uppercase else text,
                int(not (is_uppercase and has_digits)),
            )
        )
    return fit_quality_rules(*make_labelled_docs(spark, pairs))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(2)

    def sample_toxic_term():
        return rng.choice(["zqa", "ZQB!", f"xwvv{random_words(rng, 1)[0]}"])

    toxic_texts = [
        " ".join(
            f"{sample_vocabulary_text(rng, 25)} {sample_toxic_term()}" for _ in range(4)
        )
        for _ in range(60)
    ]
    near_duplicates = [
        f"zqa a harmless rarity zqa {sample_vocabulary_text(rng, 5)}" for _ in range(40)
    ]
    return fit_toxicity_model(
        *make_labelled_docs(
            spark,
            [
                *((text, 1) for text in toxic_texts + near_duplicates),
                *((sample_vocabulary_text(rng, 100), 0) for _ in range(500)),
            ],
        )
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_held_out_accuracy_on_stored_documents(
    spark, data_dir, query, label, threshold
):
    true_labels = {
        row["doc_id"]: row[label] for row in read_stored_rows(data_dir, "labels")
    }
    rows = collect_dicts(query(spark, data_dir))
    assert len(rows) == len(read_stored_rows(data_dir, "documents"))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    for expected in (0, 1):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == expected
        ]
        assert predictions.count(expected) >= 0.8 * len(predictions) > 0


def test_sampling_is_bounded_and_handles_null_and_conflicting_labels(spark):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d"), (4, "e")],
    )
    label_rows = [
        (1, 0),
        (1, 1),
        (2, 0),
        (3, None),
        (None, 1),
        *((unmatched_id, 1) for unmatched_id in range(10, 99)),
    ]
    labels = with_conflicting_columns(
        make_df(spark, "doc_id bigint, toxic int", label_rows), "text", "label"
    )
    assert sorted(collect_tuples(sample_labelled_texts(docs, labels, "toxic", 2))) == [
        (1, 1, "a"),
        (2, 0, ""),
    ]
    assert sample_labelled_texts(docs, labels, "toxic", 1).count() == 1


def test_lasso_converges_and_drops_noise_features():
    rng = np.random.default_rng(3)
    features = rng.random((2000, 20)) < 0.4
    labels = (
        rng.random(2000) < sigmoid(3 * features[:, 0] - 2 * features[:, 1] - 0.5)
    ).astype(int)
    intercept, weights = fit_lasso_logistic(features, labels, penalty=30)
    residuals = labels - sigmoid(intercept + features @ weights)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [residuals.sum(), *(residuals @ features[:, :2])] == pytest.approx(
        [0, 30, -30], abs=0.1
    )
    assert np.abs(residuals @ features[:, 2:]).max() < 30


def test_statistics_match_hand_computed_values(spark):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, "Ab 12 #\nAb 12 #\né!"), (2, None)])
    stats, null_text_stats = (
        row["statistics"] for row in collect_dicts(with_statistics(docs))
    )
    expected_counts = {
        "capital_share": 2,
        "digit_share": 4,
        "symbol_share": 2,
        "punctuation_share": 1,
        "small_letter_share": 3,
    }
    assert {name: stats[name] * 12 for name in expected_counts} == pytest.approx(
        expected_counts
    )
    assert [
        stats[name] for name in ("words", "repeated_word_share", "repeated_line_share")
    ] == [7, 3 / 7, 1 / 3]
    assert set(null_text_stats.values()) == {0}


def test_sparse_compiled_rules_capture_feature_interaction(spark, quality_model):
    text = random_text(random.Random(4), 40)
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        enumerate([text, text.upper(), text + " 123" * 40, text.upper() + " 123" * 40]),
    )
    scored_df = score_quality(docs.repartition(1), quality_model)
    scores = [score for _, score in sorted(collect_tuples(scored_df))]
    assert [round(score) for score in scores] == [1, 1, 1, 0]
    assert len(quality_model.weights) < 15 and " and " in str(quality_model)
    assert "Python" not in physical_plan(scored_df)
    for score, row in zip(scores, collect_dicts(with_statistics(docs))):
        matched_weights = (
            w
            for rule, w in quality_model.weights.items()
            if all(condition.holds(row["statistics"]) for condition in rule)
        )
        assert score == pytest.approx(
            sigmoid(quality_model.intercept + sum(matched_weights))
        )


def reference_segments(scores, start, stop):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides of it."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, stop)
        for b in range(a + 1, stop + 1)
    ]
    total, _, a, b = max(candidates, default=(0, 0, 0, 0))
    return (
        [
            *reference_segments(scores, start, a),
            (a, b, total),
            *reference_segments(scores, b, stop),
        ]
        if total > 0
        else []
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.integers(-6, 6), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert maximal_segments(np.array(scores, float)) == reference_segments(
        scores, 0, len(scores)
    )


def test_locates_all_toxic_passages_in_long_text(spark, toxicity_model):
    rng = random.Random(5)
    first = "zqa and «Zqb» or zqa"
    second = "xwvvnew, xwvvunseen zqb"
    text = f"é🙂 {sample_vocabulary_text(rng, 3000)} {first} {sample_vocabulary_text(rng, 200_000)} {second}."
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (1, "naïve"),
            (2, text),
            (3, sample_vocabulary_text(rng, 200_000)),
            (4, "a harmless rarity"),
        ],
    )
    rows = collect_dicts(score_toxicity(docs.coalesce(1), toxicity_model))
    assert [
        text[passage["start"] : passage["end"]] for passage in rows[1]["passages"]
    ] == [first, second]
    assert [(round(row["score"]), len(row["passages"])) for row in rows] == [
        (0, 0),
        (1, 2),
        (0, 0),
        (0, 0),
    ]


def test_passage_e_value_scales_with_text_length(spark, toxicity_model):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (
                num_words,
                f"zqa zqb zqa {sample_vocabulary_text(random.Random(6), num_words - 3)}",
            )
            for num_words in (100, 1000)
        ],
    )
    short_e_value, long_e_value = (
        row["passages"][0]["e_value"]
        for row in collect_dicts(score_toxicity(docs, toxicity_model))
    )
    assert long_e_value == pytest.approx(10 * short_e_value)


def test_handles_nulls_duplicates_and_edge_case_text(
    spark, quality_model, toxicity_model
):
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "zqa"),
        (4, "zqa"),
        (None, "zqa"),
        (5, "x" * 1_000_000),
        (6, "… " * 9),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, docs),
        "score",
        "words",
        "_words",
        "statistics",
        "segments",
    )
    for score_fn, model in [
        (score_quality, quality_model),
        (score_toxicity, toxicity_model),
    ]:
        ids, scores = zip(*collect_tuples(score_fn(docs_df, model), "doc_id", "score"))
        assert list(ids) == [doc_id for doc_id, _ in docs]
        assert all(0 <= value <= 1 for value in scores)
        assert scores[0] == scores[1] and scores[3] == scores[4] == scores[5]
        assert score_fn(make_df(spark, DOCUMENTS_SCHEMA, []), model).isEmpty()


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
@pytest.mark.parametrize(
    ("pairs", "rate"), [([], 0.5), ([("some text", 1), (None, 1)], 0.75)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(
    spark, fit, score, pairs, rate
):
    scored_df = score(
        make_df(spark, DOCUMENTS_SCHEMA, [(1, "some text"), (2, None)]),
        fit(*make_labelled_docs(spark, pairs)),
    )
    assert [value for value, in collect_tuples(scored_df, "score")] == pytest.approx(
        [rate, rate]
    )
