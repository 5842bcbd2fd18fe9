import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from roadrisk.llm import near_duplicates, queries
from roadrisk.llm.near_duplicates import (
    MinHashBanding,
    drop_near_duplicates,
    near_duplicate_groups,
)
from roadrisk.llm.shingles import (
    count_shingle_frequencies,
    half_band_keys,
    shingle_sets,
)
from tests import brute_force
from tests.frames import make_df, read_stored_rows, collect_tuples
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    random_text,
    shingles,
    with_conflicting_columns,
)


def expected_groups(docs, percent):
    doc_shingles = [shingles(text) for _, text in docs]
    inverted_index = defaultdict(list)
    edges = []
    for i, shingle_set in enumerate(doc_shingles):
        for j, overlap in Counter(
            j for shingle in shingle_set for j in inverted_index[shingle]
        ).items():
            if 100 * overlap >= percent * len(shingle_set | doc_shingles[j]):
                edges.append((docs[i][0], docs[j][0]))
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    groups = brute_force.connected_components({doc_id for doc_id, _ in docs}, edges)
    group_ids = {doc_id: min(group) for group in groups for doc_id in group}
    return sorted(
        (doc_id, len(shingle_set), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for (doc_id, _), shingle_set in zip(docs, doc_shingles)
    )


def make_near_duplicate_corpus():
    """Build a corpus with a near-duplicate cluster, an edit chain, a shared passage, exact duplicates and unique texts."""
    rng = random.Random(1)
    base = random_text(rng, 150)
    passage = random_text(rng, 70)
    chain = [random_text(rng, 120)]
    for _ in range(60):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        apply_random_edits(rng, base, rng.choice([1, 1, 2, 2, 3, 5]))
        for _ in range(150)
    ] + chain
    texts += [f"{random_text(rng, rng.randint(1, 40))} {passage}" for _ in range(80)]
    texts += [random_text(rng, 30)] * 100 + [
        random_text(rng, rng.randint(1, 300)) for _ in range(60)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("percent", "block_shingles"), [(85, 8_000), (80, 1 << 18)])
def test_groups_match_brute_force_regardless_of_block_size(
    spark, percent, block_shingles
):
    docs = make_near_duplicate_corpus()
    groups_df = near_duplicate_groups(
        make_df(spark, DOCUMENTS_SCHEMA, docs), MinHashBanding(percent), block_shingles
    )
    assert sorted(collect_tuples(groups_df)) == expected_groups(docs, percent)


def test_groups_match_brute_force_on_stored_documents(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(data_dir, "documents")
    ]
    assert sorted(
        collect_tuples(queries.duplicate_groups(spark, data_dir))
    ) == expected_groups(docs, 85)


def test_large_cluster_and_shared_passage_need_no_blockwise_comparisons(
    spark, monkeypatch
):
    rng = random.Random(2)
    base = random_text(rng, 200)
    passage = random_text(rng, 80)
    texts = [apply_random_edits(rng, base, 1) for _ in range(600)] + [
        f"{passage} {random_text(rng, 40)}" for _ in range(600)
    ]
    block_assignments = []
    original_fn = near_duplicates._seat_meetings
    monkeypatch.setattr(
        near_duplicates,
        "_seat_meetings",
        lambda *args: block_assignments.append(original_fn(*args))
        or block_assignments[-1],
    )
    groups_df = near_duplicate_groups(
        make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)), block_shingles=20_000
    )
    assert groups_df.filter("kept").count() == 601
    assert sum(df.count() for df in block_assignments) == 0


def test_handles_edge_case_rows(spark, either_join):
    words = [f"w{n}" for n in range(24)]
    long_text = random_text(random.Random(3), 300_000)
    docs = [
        *[(1, None), (2, ""), (3, " \t\n"), (4, " \t\n")],
        *[
            (5, "One two"),
            (6, "one\x0b TWO\n"),
            (7, "one two three"),
            (8, "É a"),
            (9, "é a"),
            (10, "é\xa0a"),
        ],
        # Sharing 17 of 20 shingles exactly meets the 85% Jaccard threshold; 16 of 20 falls below it.
        *[(11, " ".join(words)), (12, " ".join(words[:21])), (13, " ".join(words[4:]))],
        *[
            (14, long_text),
            (15, f"{long_text} end"),
            (16, "x " * 50),
            (16, "x " * 50),
            (17, "x " * 9),
        ],
        *[
            (18, "first version"),
            (18, "second version"),
            (-1, "second version"),
            (19, "first version"),
        ],
    ]
    df = make_df(spark, DOCUMENTS_SCHEMA, [*docs, (None, "one two")])
    df = with_conflicting_columns(
        df, "component_id", "kept", "count", "row", "home", "_lane"
    )
    actual = collect_tuples(near_duplicate_groups(df, MinHashBanding(85)))
    actual.remove((None, 1, None, True))
    assert sorted(actual) == expected_groups(docs, 85)
    assert {
        doc_id: group_id for doc_id, _, group_id, is_kept in actual if not is_kept
    } == {6: 5, 12: 11, 15: 14, 17: 16, 18: -1, 19: -1}

    deduplicated_df = drop_near_duplicates(df, MinHashBanding(85))
    assert deduplicated_df.columns == df.columns
    assert Counter(
        doc_id for doc_id, in collect_tuples(deduplicated_df, "doc_id")
    ) == Counter([-1, *range(1, 6), *range(7, 12), 13, 14, 16, None])


def test_shingle_frequencies_have_one_entry_per_distinct_shingle():
    sets = pa.array([[9], [3, 1], [], [1, 2], [1]])[1:]
    assert [array.tolist() for array in count_shingle_frequencies(sets)] == [
        [1, 2, 3],
        [0, 2, 0],
        [3, 1, 1],
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_df(spark, DOCUMENTS_SCHEMA, [])).isEmpty()


def test_half_band_count_and_collision_rate_match_minhash_theory():
    assert MinHashBanding(85).halves == 24
    rng = random.Random(4)
    texts = [text := random_text(rng, 500), apply_random_edits(rng, text, 10)]
    keys_a, keys_b = half_band_keys(
        *shingle_sets(pa.array(texts), 5), halves=4000, rows=4
    )
    shingles_a, shingles_b = map(shingles, texts)
    assert np.mean(keys_a == keys_b) == pytest.approx(
        (len(shingles_a & shingles_b) / len(shingles_a | shingles_b)) ** 4, abs=0.03
    )
