import random
import re

import pytest

from roadrisk.llm import queries
from roadrisk.llm.decontamination import (
    ContainmentSearch,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.frames import assert_same_rows, make_df, read_stored_rows, collect_tuples
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    random_text,
    make_shingles,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def expected_leaks(docs, items, percent=50):
    shingled_docs, shingled_items = (
        [
            (key, make_shingles(re.findall(r"[^\W_]+", (text or "").lower())))
            for key, text in rows
        ]
        for rows in (docs, items)
    )
    return [
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in shingled_docs
        for item_id, item_shingles in shingled_items
        if item_shingles
        and 100 * len(doc_shingles & item_shingles) >= percent * len(item_shingles)
    ]


@pytest.mark.parametrize(("percent", "broadcast_bytes"), [(50, 1 << 20), (80, 0)])
def test_leaks_match_brute_force_across_item_sizes(spark, percent, broadcast_bytes):
    rng = random.Random(1)
    items = list(
        enumerate(
            random_text(rng, size)
            for size in [5, 6, 9, 14, 20, 21, 37, 60, 130, 400, 900]
        )
    )
    docs = []
    for doc_id in range(200):
        item_words = rng.choice(items)[1].split()
        excerpt = apply_random_edits(
            rng, " ".join(item_words), rng.randint(0, len(item_words) // 8)
        ).split()
        excerpt = " ".join(
            excerpt[: rng.randint(len(item_words) // 2, len(item_words) + 20)]
        )
        docs.append(
            (
                doc_id,
                f"{random_text(rng, rng.choice([0, 10, 2000]))} {excerpt} {random_text(rng, rng.choice([0, 50]))}",
            )
        )
    input_dfs = make_df(spark, DOCUMENTS_SCHEMA, docs), make_df(
        spark, ITEMS_SCHEMA, items
    )
    expected = expected_leaks(docs, items, percent)
    assert 50 < len(expected) < 190
    assert_same_rows(
        collect_tuples(
            find_leaks(*input_dfs, ContainmentSearch(percent), broadcast_bytes)
        ),
        expected,
    )


def test_contamination_flags_match_brute_force_on_stored_documents(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(data_dir, "documents")
    ]
    leaks = expected_leaks(
        docs,
        [
            (row["item_id"], row["text"])
            for row in read_stored_rows(data_dir, "benchmark")
        ],
    )
    contaminated_ids = {doc_id for doc_id, _, _ in leaks}
    flags = collect_tuples(
        queries.contaminated_documents(spark, data_dir), "doc_id", "contaminated"
    )
    assert contaminated_ids
    assert sorted(flags) == sorted(
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in docs
    )


def test_handles_nulls_duplicates_and_edge_case_text(spark, either_join):
    question = "what is the capital of the invented land of Ostrevane"
    items = [
        (1, question),
        (1, question),
        (None, "an item that has no id"),
        (2, None),
        (3, "?!"),
        (4, "yes"),
    ]
    filler = random_text(random.Random(2), 100_000)
    docs = [
        (1, None, 0),
        (2, "", 0),
        (3, "?!", 0),
        (4, "Q: WHAT is the capital,\nof the (invented) land of Ostrevane?", 1),
        (5, f"{filler} {question}", 1),
        (6, f"{question}. An item that has no id.", 2),
        *[(7, question, 1)] * 2,
        (7, "a clean text under the same id", 0),
        (None, question, 1),
        (None, "yes and no", 0),
        (8, "Yes.", 1),
    ]
    docs_df = make_df(spark, f"{DOCUMENTS_SCHEMA}, leaks int", docs)
    docs_df = with_conflicting_columns(
        docs_df, "item_id", "document", "hash", "words", "containment"
    )
    benchmark_df = with_conflicting_columns(
        make_df(spark, ITEMS_SCHEMA, items), "doc_id", "item", "hashes"
    )
    expected = [
        (doc_id, leak_count > 0, leak_count, float(leak_count > 0))
        for doc_id, _, leak_count in docs
    ]
    assert_same_rows(collect_tuples(flag_contaminated(docs_df, benchmark_df)), expected)
    assert_same_rows(
        collect_tuples(drop_contaminated(docs_df, benchmark_df)),
        collect_tuples(docs_df.filter("leaks = 0")),
    )


def test_handles_empty_input(spark):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, "a b c d e")])
    items = make_df(spark, ITEMS_SCHEMA, [(1, "a b c d e")])
    assert collect_tuples(
        flag_contaminated(docs, make_df(spark, ITEMS_SCHEMA, []))
    ) == [(1, False, 0, 0)]
    assert flag_contaminated(make_df(spark, DOCUMENTS_SCHEMA, []), items).isEmpty()


def test_sketches_stay_small_as_items_grow():
    search = ContainmentSearch()
    assert [search.tune(*size_range) for size_range in [(1, 1), (8, 15)]] == [
        (1, 1),
        (10, 2),
    ]
    assert search.tune(4096, 8191)[0] < 32
