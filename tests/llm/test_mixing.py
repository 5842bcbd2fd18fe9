import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from roadrisk.llm import queries
from roadrisk.llm.mixing import SourceMixer, pivotal_round, assign_cyclic_weights
from tests.frames import make_df, collect_dicts, read_stored_rows, collect_tuples
from tests.llm.texts import split, with_conflicting_columns

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_mix_meets_its_targets(decisions, docs):
    assert Counter((row["doc_id"], row["size"]) for row in decisions) == Counter(
        (doc_id, len(split(text))) for doc_id, _, text in docs
    )
    by_source = defaultdict(list)
    for row in decisions:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        rows = by_source[source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in rows
        )
        assert all(
            abs(row["copies"] - target / sizes[source]) < 1
            for row in rows
            if row["size"]
        )
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )


def test_pivotal_rounding_preserves_total_and_expected_values():
    rng = np.random.default_rng(1)
    probabilities = np.array([0.1, 0.5, 0.9, 0.3, 1.0, 0.0, 0.7])
    sizes = np.array([5, 1, 40, 7, 3, 9, 7])
    outcomes = np.array([pivotal_round(probabilities, sizes, rng) for _ in range(4000)])
    assert outcomes @ sizes == pytest.approx(probabilities @ sizes)
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.025)


def test_deep_tree_meets_targets_regardless_of_partitioning(spark, either_join):
    rng = random.Random(2)
    sources = (
        ["hot"] * 600
        + ["Z"] * 3
        + ["é"] * 200
        + ["a"] * 40
        + ["\U0001f642"] * 50
        + ["￮"] * 70
        + [None] * 30
    )
    docs = [
        (doc_id, source, "w " * rng.randint(1, 60))
        for doc_id, source in enumerate(sources)
    ]
    df = make_df(spark, SOURCE_DOCUMENTS_SCHEMA, docs)
    weights = assign_cyclic_weights(df, (5, 2, 1))
    decisions, repartitioned, reseeded = (
        collect_dicts(
            SourceMixer(input_df, weights, seed=seed, fan_in=10)
            .decisions()
            .orderBy("doc_id")
        )
        for input_df, seed in [(df, 0), (df.repartition(5), 0), (df, 1)]
    )
    assert_mix_meets_its_targets(decisions, docs)
    assert decisions == repartitioned != reseeded


def test_mix_meets_targets_on_stored_documents(spark, data_dir):
    docs = [
        (row["doc_id"], row["source"], row["text"])
        for row in read_stored_rows(data_dir, "documents")
    ]
    assert_mix_meets_its_targets(
        collect_dicts(queries.source_mix(spark, data_dir)), docs
    )


def test_handles_edge_case_rows(spark):
    docs = [
        *[
            (1, "a", None),
            (2, "a", " \n"),
            (3, "a", "x\xa0y z"),
            (3, "a", "x\xa0y z"),
            (3, "a", "other"),
        ],
        *[(None, None, "no id"), (4, "blank", ""), (5, "unweighted", "w " * 200_000)],
    ]
    df = with_conflicting_columns(
        make_df(spark, SOURCE_DOCUMENTS_SCHEMA, docs),
        "size",
        "copies",
        "weight",
        "row",
        "document",
    )
    mixer = SourceMixer(
        df,
        make_df(
            spark,
            WEIGHTS_SCHEMA,
            [("a", 1), ("a", 1), (None, 1), ("blank", 1), ("absent", 9), ("a", None)],
        ),
    )
    assert Counter(
        collect_tuples(
            mixer.decisions(), "doc_id", "size", "source_size", "target", "taken"
        )
    ) == Counter(
        [
            *[
                (1, 0, 5, 15, 0),
                (2, 0, 5, 15, 0),
                (3, 2, 5, 15, 6),
                (3, 2, 5, 15, 6),
                (3, 1, 5, 15, 3),
            ],
            *[(None, 2, 2, 6, 6), (4, 0, 0, 0, 0), (5, 200_000, 200_000, 0, 0)],
        ]
    )
    mixed_df = mixer.documents()
    assert mixed_df.columns == df.columns
    assert Counter(collect_tuples(mixed_df, "doc_id", "text")) == {
        (3, "x\xa0y z"): 6,
        (3, "other"): 3,
        (None, "no id"): 3,
    }


@pytest.mark.parametrize("docs", [[], [(1, "a", None)]])
def test_input_without_words_produces_empty_mix(spark, docs):
    df = make_df(spark, SOURCE_DOCUMENTS_SCHEMA, docs)
    mixer = SourceMixer(df, assign_cyclic_weights(df, (5, 2, 1)))
    assert collect_tuples(mixer.decisions(), "target", "taken") == [(0, 0)] * len(docs)
    assert mixer.documents().isEmpty()
